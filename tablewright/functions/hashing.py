"""Deterministic pseudo-random values derived from a row's key, independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from tablewright.functions.sql import literal

HASH_DIGITS = 32


def seeded_hash(seed: int, key: str) -> str:
    """Return the hex MD5 of ``<seed>:<key>``. Sorting by it gives the same pseudo-random order on any engine."""
    return f"md5(concat({literal(f'{seed}:')}, string({key})))"


def uniform(*values: str) -> str:
    """Hash the given expressions to a deterministic uniform value in the open interval (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({', '.join(values)}), 12) + 0.5D) / {literal(2.0**52)})"


def seeded_content_hash(seed: int, values: Sequence[str]) -> str:
    """Hash multiple nullable values of any type to a hex string of the same length as ``seeded_hash``."""
    # xxhash64 skips nulls, so hash a null indicator for each value as well.
    hash_inputs = ", ".join(f"{value}, {value} IS NULL" for value in values)
    halves = (
        f"lpad(hex(xxhash64({seed}L, {half}, {hash_inputs})), {HASH_DIGITS // 2}, '0')"
        for half in (0, 1)
    )
    return f"concat({', '.join(halves)})"
