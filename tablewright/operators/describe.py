"""Descriptive statistics of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.concurrency import run_concurrently
from tablewright.functions.sql import array_of, literal, aliased_columns, struct_of
from tablewright.operators.columns import numeric_columns, unpivot_numeric_columns
from tablewright.operators.moments import SAMPLE_STDDEV, group_moments
from tablewright.operators.quantiles import QUARTILES, column_quantiles
from tablewright.workspace import create_constant_table

# Maps the ``describe`` statistics, in output order, to the short labels used in reports.
STATISTIC_LABELS = {
    "num_values": "count",
    "mean_value": "mean",
    "std_value": "std",
    "min_value": "min",
    "q1": "25%",
    "median_value": "50%",
    "q3": "75%",
    "max_value": "max",
}

_DESCRIBE_SCHEMA = """column_name string, num_values bigint, mean_value double, std_value double,
                  min_value double, q1 double, median_value double, q3 double, max_value double"""


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per numeric column with its count, mean, sample standard deviation, min, max and exact quartiles."""
    columns = numeric_columns(df) if columns is None else columns
    moments_df = group_moments(
        unpivot_numeric_columns(df, columns), ["column_index"], "value"
    ).selectExpr(
        "column_index", f"struct(mean_value, {SAMPLE_STDDEV}, min_value, max_value)"
    )
    stats_by_index, quartiles = run_concurrently(
        df.sparkSession,
        lambda: dict(moments_df.collect()),
        lambda: column_quantiles(df, columns, list(QUARTILES.values())),
    )
    rows = []
    for index, name in enumerate(columns):
        mean, stddev, min_value, max_value = stats_by_index.get(index, [None] * 4)
        rows.append(
            (
                name,
                quartiles[name].num_values,
                mean,
                stddev,
                min_value,
                *quartiles[name].values,
                max_value,
            )
        )
    return create_constant_table(df.sparkSession, rows, _DESCRIBE_SCHEMA)


def unpivot_description(summary_df: DataFrame) -> DataFrame:
    """Unpivot the result of ``describe`` to long format: ``column_name``, ``statistic`` and ``value``."""
    struct_exprs = (
        struct_of(statistic=literal(label), value=f"double({name})")
        for name, label in STATISTIC_LABELS.items()
    )
    return summary_df.selectExpr("column_name", f"inline({array_of(struct_exprs)})")


def transpose_description(summary_df: DataFrame) -> DataFrame:
    """Transpose the result of ``describe`` to one row per statistic and one column per input column."""
    labelled_df = summary_df.select(
        "column_name",
        *aliased_columns(**{label: name for name, label in STATISTIC_LABELS.items()}),
    )
    transposed_df = labelled_df.transpose()
    return transposed_df.toDF("statistic", *transposed_df.columns[1:])
