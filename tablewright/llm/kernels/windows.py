"""Compact windows over token sequences, and similarity measures for aligned passages."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm.kernels.ragged import RaggedArray, concat_ranges

# Multiplying by an odd constant permutes 32-bit positions; the modular inverse recovers them.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)

_PASSAGES_PER_CHUNK = 4_096


def compact_windows(
    hashes: RaggedArray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group all passages of ``length`` tokens by the position of their minimum hash.

    Returns three arrays of positions in the flat array, sorted by centre: each window's centre (the
    position of the minimum hash), and the first and last start of the passages that share it. Each passage
    belongs to exactly one window.

    The windows are the nodes of each row's Cartesian tree that span at least ``length`` tokens. The trees
    of all rows are built together, level by level. Hash ties are broken by the permuted position within
    the row, which keeps the tree shallow for repetitive text.
    """
    tie_breakers = concat_ranges(0, hashes.lengths).astype(np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    keys = np.append(
        hashes.values & _HIGH_32_BITS_MASK | tie_breakers, _HIGH_32_BITS_MASK
    )
    row_offsets = hashes.offsets[:-1]
    lefts = hashes.offsets[:-1]
    rights = hashes.offsets[1:]
    levels = [np.zeros((3, 0), np.int64)]
    while (is_wide := rights - lefts >= length).any():
        row_offsets = row_offsets[is_wide]
        lefts = lefts[is_wide]
        rights = rights[is_wide]
        min_keys = np.minimum.reduceat(
            keys[: rights[-1] + 1], np.column_stack([lefts, rights]).ravel()
        )[::2]
        centres = row_offsets + min_keys.astype(np.uint32) * np.uint32(
            _HASH_MULTIPLIER_INVERSE
        )
        levels.append(
            [
                centres,
                np.maximum(lefts, centres - length + 1),
                np.minimum(centres, rights - length),
            ]
        )
        lefts = np.column_stack([lefts, centres + 1]).ravel()
        rights = np.column_stack([centres, rights]).ravel()
        row_offsets = np.repeat(row_offsets, 2)
    windows = np.concatenate(levels, axis=1)
    return tuple(windows[:, windows[0].argsort()])


def are_identical(
    tokens_a: np.ndarray, tokens_b: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return whether two aligned sequences match on all ``length`` tokens from each start."""
    mismatch_counts = np.concatenate([[0], np.cumsum(tokens_a != tokens_b)])
    return mismatch_counts[starts + length] == mismatch_counts[starts]


def jaccard(
    tokens_a: np.ndarray, tokens_b: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the Jaccard similarity of the two passages of ``length`` tokens at each start."""
    similarities = np.zeros(len(starts))
    for chunk_start in range(0, len(starts), _PASSAGES_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _PASSAGES_PER_CHUNK)
        passages_a, passages_b = (
            sliding_window_view(tokens, length)[starts[chunk]]
            for tokens in (tokens_a, tokens_b)
        )
        union_size = _count_distinct(np.hstack([passages_a, passages_b]))
        similarities[chunk] = (
            _count_distinct(passages_a) + _count_distinct(passages_b) - union_size
        ) / union_size
    return similarities


def shared_token_mask(
    tokens_a: np.ndarray, tokens_b: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """For each start, mark the tokens of the ``tokens_a`` passage that also occur in the ``tokens_b`` passage."""
    passages_a, passages_b = (
        sliding_window_view(tokens, length)[starts] for tokens in (tokens_a, tokens_b)
    )
    is_shared = np.zeros(passages_a.shape, bool)
    for column in passages_b.T:
        is_shared |= passages_a == column[:, None]
    return is_shared


def _count_distinct(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + (sorted_rows[:, 1:] != sorted_rows[:, :-1]).sum(axis=1)
