"""Helpers for safely building Spark SQL expression strings."""

from __future__ import annotations

import datetime
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_ ,.:%*()\[\]-]*")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote(name) for name in names]


def literal(value: Any) -> str:
    """Losslessly convert a Python value, or a nested list of values, to a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, Decimal):
        return f"{value}BD"
    if isinstance(value, str):
        # Hex-encode unsafe strings to bypass the parser's escape rules and variable substitution.
        return (
            f"'{value}'"
            if _SAFE_LITERAL_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, (bytes, bytearray)):
        return f"X'{value.hex()}'"
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP '{value.astimezone().isoformat()}'"
    if isinstance(value, datetime.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (list, tuple)):
        return array_of(literal(item) for item in value)
    raise TypeError(f"cannot write a {type(value).__name__} as a SQL constant")


def double(value: float | None) -> str:
    """Return a double literal, or a typed null for ``None``."""
    return "double(NULL)" if value is None else literal(float(value))


def array_of(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def lookup(values: Sequence[Any], index: str, data_type: str) -> str:
    """Index into a literal array of Python values, avoiding a lookup join. A null index returns null."""
    return f"CAST({literal(list(values))} AS array<{data_type}>)[{index}]"


def struct_of(**fields: str) -> str:
    """Build a struct from the given field names and expressions."""
    pairs = (f"{literal(name)}, {sql}" for name, sql in fields.items())
    return f"named_struct({', '.join(pairs)})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def sum_of(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree to limit expression depth on wide tables."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    mid = len(terms) // 2
    return f"({sum_of(terms[:mid])} + {sum_of(terms[mid:])})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``AND``. An empty input gives ``true``."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def is_in(value: str, choices: Iterable[Any]) -> str:
    """Build an ``IN`` predicate from Python values. An empty input gives ``false``."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"{value} IN ({in_list})" if in_list else "false"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from names and SQL expressions.

    A column is never aliased to its own name. The optimizer's constraint propagation duplicates every filter
    below a projection for each combination of aliases, which exhausts memory for a filter on dozens of columns.
    """
    return [
        F.expr(sql if sql == quote(name) else f"{sql} AS {quote(name)}")
        for name, sql in expressions.items()
    ]


def to_column_map(expressions: Mapping[str, str]) -> dict[str, Column]:
    """Convert names and SQL expressions to the mapping that ``withColumns`` expects."""
    return {name: F.expr(sql) for name, sql in expressions.items()}
