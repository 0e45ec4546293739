"""Row filters that never match missing values. All of them support predicate pushdown to the file scan."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tablewright.functions.missing import is_not_missing
from tablewright.functions.sql import all_of, is_in, literal, quote
from tablewright.operators.columns import get_fields

COMPARISON_OPERATORS = ("=", "!=", "<", "<=", ">", ">=")


def filter_isin(df: DataFrame, column: str, values: Iterable[Any]) -> DataFrame:
    """Keep rows where the column's value is in ``values``."""
    return df.filter(is_in(quote(column), values))


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where none of the given columns is null or NaN."""
    return df.filter(all_of(is_not_missing(field) for field in get_fields(df, columns)))


def comparison_condition(df: DataFrame, column: str, operator: str, value: Any) -> str:
    """Build the SQL predicate ``column <operator> value``, which is false for null and NaN."""
    if operator not in COMPARISON_OPERATORS:
        raise ValueError(
            f"the comparison must be one of {COMPARISON_OPERATORS}, not {operator!r}"
        )
    return all_of(
        [
            is_not_missing(df.schema[column]),
            f"{quote(column)} {operator} {literal(value)}",
        ]
    )


def filter_by_comparison(
    df: DataFrame, column: str, operator: str, value: Any
) -> DataFrame:
    """Keep rows that satisfy ``column <operator> value``."""
    return df.filter(comparison_condition(df, column, operator, value))


def year_condition(df: DataFrame, column: str, year: int) -> str:
    """Build a SQL predicate that matches dates, timestamps or ISO date strings in the given year."""
    quoted_col = quote(column)
    data_type = df.schema[column].dataType
    if isinstance(data_type, StringType):
        return f"({quoted_col} LIKE '{year:04d}%')"
    start, end = (
        f"CAST('{boundary_year:04d}-01-01' AS {data_type.simpleString()})"
        for boundary_year in (year, year + 1)
    )
    return f"({quoted_col} >= {start} AND {quoted_col} < {end})"


def filter_by_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Keep rows whose date falls in the given year."""
    return df.filter(year_condition(df, column, year))
