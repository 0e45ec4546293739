"""Data profiling: table shape, column types and missing value counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tablewright.concurrency import run_concurrently
from tablewright.functions.missing import value_of
from tablewright.functions.sql import array_of, literal, aliased_columns, struct_of
from tablewright.operators.columns import data_columns, get_fields, is_numeric
from tablewright.operators.counts import binned_value_counts, value_counts
from tablewright.operators.describe import describe, unpivot_description
from tablewright.operators.missing import with_missing_counts
from tablewright.workspace import create_constant_table

_NUM_MISSING = "num_rows - non_null"
_PERCENT_MISSING = f"try_divide(100D * ({_NUM_MISSING}), num_rows)"


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``num_rows`` and ``num_columns``."""
    return df.agg(
        *aliased_columns(num_rows="count(*)", num_columns=str(len(data_columns(df))))
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return each column's position and type, and whether it is numeric. No data is read."""
    rows = [
        (field.name, position, field.dataType.simpleString(), is_numeric(field))
        for position, field in enumerate(get_fields(df, data_columns(df)))
    ]
    schema = (
        "column_name string, column_position int, data_type string, is_numeric boolean"
    )
    return create_constant_table(df.sparkSession, rows, schema)


def column_info(df: DataFrame) -> DataFrame:
    """Return ``column_types`` plus each column's ``non_null`` count and the table's shape, in one scan."""
    columns = data_columns(df)
    counts_expr = array_of(
        f"count({value_of(field)})" for field in get_fields(df, columns)
    )
    counts_df = df.agg(
        *aliased_columns(counts=counts_expr, num_rows="count(*)")
    ).selectExpr(
        "posexplode(counts) AS (column_position, non_null)",
        "num_rows",
        f"{len(columns)} AS num_columns",
    )
    types_df = column_types(df)
    return counts_df.join(types_df, "column_position").select(
        *types_df.columns, "non_null", "num_rows", "num_columns"
    )


def nulls_by_col(df: DataFrame) -> DataFrame:
    """Count missing values per column. ``missing_rank`` orders columns by most missing, then by name."""
    counts_expr = array_of(
        struct_of(non_null=f"count({value_of(field)})", column_name=literal(field.name))
        for field in get_fields(df, data_columns(df))
    )
    sorted_counts_df = df.agg(
        *aliased_columns(tallies=f"sort_array({counts_expr})", num_rows="count(*)")
    )
    return (
        sorted_counts_df.selectExpr("posexplode(tallies) AS (place, tally)", "num_rows")
        .selectExpr("tally.*", "place", "num_rows")
        .select(
            "column_name",
            *aliased_columns(
                num_rows_missing=_NUM_MISSING,
                percent_rows_missing=_PERCENT_MISSING,
                missing_rank="place + 1",
            ),
        )
    )


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """Return only the columns that have missing values, with their ``num_rows_missing``."""
    return (
        nulls_by_col(df)
        .filter("num_rows_missing > 0")
        .select("column_name", "num_rows_missing")
    )


def nulls_by_row(df: DataFrame) -> DataFrame:
    """Return ``num_rows`` for each distinct count of missing values per row."""
    return (
        with_missing_counts(df)
        .groupBy("num_cols_missing", "percent_cols_missing")
        .agg(*aliased_columns(num_rows="count(*)"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its missing value counts and, if numeric, its descriptive statistics."""
    missing_counts_df = column_info(df).select(
        "column_name",
        "is_numeric",
        "num_rows",
        *aliased_columns(
            num_rows_missing=_NUM_MISSING, percent_rows_missing=_PERCENT_MISSING
        ),
    )
    return missing_counts_df.join(
        describe(df).drop("num_values"), "column_name", "left"
    )


def summarize(df: DataFrame) -> DataFrame:
    """Return the full profile in long format, with columns ``section``, ``column_name``, ``item`` and ``value``.

    The sections are ``info``, ``describe``, ``value_counts`` (binned for numeric columns),
    ``nulls_by_col`` and ``nulls_by_row``, whose column name is ``*``.
    """
    stats_df, binned_counts_df = run_concurrently(
        df.sparkSession, lambda: describe(df), lambda: binned_value_counts(df)
    )
    column_metrics = [
        ("info", "'non_null'", "non_null"),
        ("nulls_by_col", "'num_rows_missing'", _NUM_MISSING),
        ("nulls_by_col", "'percent_rows_missing'", _PERCENT_MISSING),
    ]
    row_nulls_df = nulls_by_row(df).selectExpr("'*' AS column_name", "*")
    sections = [
        _to_summary_rows(column_info(df), column_metrics),
        _to_summary_rows(
            unpivot_description(stats_df), [("describe", "statistic", "value")]
        ),
        _to_summary_rows(value_counts(df), [("value_counts", "value", "num_rows")]),
        _to_summary_rows(binned_counts_df, [("value_counts", "bin", "num_rows")]),
        _to_summary_rows(
            row_nulls_df, [("nulls_by_row", "num_cols_missing", "num_rows")]
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def _to_summary_rows(
    report_df: DataFrame, metrics: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Unpivot each report row into one summary row per (section, item expression, value expression) tuple."""
    row_exprs = (
        struct_of(
            section=literal(section),
            column_name="column_name",
            item=f"string({item_expr})",
            value=f"double({value_expr})",
        )
        for section, item_expr, value_expr in metrics
    )
    return report_df.selectExpr(f"inline({array_of(row_exprs)})")
