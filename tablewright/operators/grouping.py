"""Aggregations that return one row per key or group.

All of them use partial aggregation before the shuffle, so a hot key shuffles only one row per task.
Rows with a missing key are excluded.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tablewright.functions.missing import as_double
from tablewright.functions.sql import array_of, aliased_columns, quote, quote_all
from tablewright.operators.columns import nan_to_null, select_columns
from tablewright.operators.filters import filter_not_null


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; missing values sort lowest.

    Ties are broken by the remaining columns, so the result does not depend on input row order.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by),
    ]
    valid_df = nan_to_null(filter_not_null(df, [key]))
    latest_df = valid_df.groupBy(quote(key)).agg(
        *aliased_columns(_winner=f"max(struct({', '.join(quote_all(sort_columns))}))")
    )
    return select_columns(latest_df.selectExpr(quote(key), "_winner.*"), df.columns)


def column_max_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the maximum of every non-key column for each key. The values may come from different rows."""
    max_exprs = {name: f"max({quote(name)})" for name in df.columns if name != key}
    return (
        nan_to_null(filter_not_null(df, [key]))
        .groupBy(quote(key))
        .agg(*aliased_columns(**max_exprs))
    )


def max_date_per_key_value(
    df: DataFrame, key: str, value_column: str, date: str
) -> DataFrame:
    """Return the latest date for each distinct key and value pair. Missing values form one group per key."""
    valid_df = nan_to_null(filter_not_null(df, [key]))
    return valid_df.groupBy(quote(key), quote(value_column)).agg(
        *aliased_columns(**{date: f"max({quote(date)})"})
    )


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``num_rows`` for each distinct combination of the keys."""
    return group_mean(df, keys, {})


def group_mean(
    df: DataFrame, keys: Sequence[str], mean_columns: Mapping[str, str]
) -> DataFrame:
    """Return ``num_rows`` and the requested means per group, or for the whole table if there are no keys.

    ``mean_columns`` maps output names to input columns. Each mean ignores missing values in its own column.
    """
    avg_exprs = {
        name: f"avg({as_double(column)})" for name, column in mean_columns.items()
    }
    return (
        filter_not_null(df, keys)
        .groupBy(*quote_all(keys))
        .agg(*aliased_columns(num_rows="count(*)", **avg_exprs))
    )


def aggregate_to_rows(df: DataFrame, row_exprs: Iterable[str]) -> DataFrame:
    """Build a report in a single scan, with one output row per struct of whole-table aggregates."""
    return df.agg(*aliased_columns(report=array_of(row_exprs))).selectExpr(
        "inline(report)"
    )


def count_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return ``num_rows`` per key, with ``is_repeated`` flagging duplicate keys that would fan out a join."""
    return group_count(df, [key]).selectExpr("*", "num_rows > 1 AS is_repeated")
