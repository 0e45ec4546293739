"""Missing-value expressions. Null and floating-point NaN are missing; empty strings are not.

Spark includes NaN in aggregates and sorts it above every number, so every operator reads its
input through these expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, FloatType, StructField

from tablewright.functions.sql import sum_of, quote


def is_floating_point(field: StructField) -> bool:
    """Return whether the column is a float or double, and so can contain NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def value_of(field: StructField) -> str:
    """Return the column in its original type, with NaN replaced by null."""
    name = quote(field.name)
    return f"nanvl({name}, NULL)" if is_floating_point(field) else name


def as_double(name: str) -> str:
    """Cast the column to double, with NaN replaced by null."""
    return f"nanvl(double({quote(name)}), NULL)"


def is_not_missing(field: StructField) -> str:
    """Build a predicate for non-missing values. It is never null and can be pushed down to the file scan."""
    name = quote(field.name)
    return (
        f"({name} IS NOT NULL AND NOT isnan({name}))"
        if is_floating_point(field)
        else f"({name} IS NOT NULL)"
    )


def count_non_missing(fields: Iterable[StructField]) -> str:
    """Count the non-missing values in each row across the given columns."""
    return sum_of([f"int({is_not_missing(field)})" for field in fields])
