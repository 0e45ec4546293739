"""Per-group count, mean, variance, min and max, in a form that can be merged incrementally across batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.functions.missing import as_double
from tablewright.functions.sql import aliased_columns, quote_all

# SQL expressions over a row of moments; null if there are fewer than two values.
SAMPLE_VARIANCE = "if(num_values > 1, sum_squares / (num_values - 1), NULL)"
SAMPLE_STDDEV = f"sqrt({SAMPLE_VARIANCE})"


def moment_aggregates(column: str) -> dict[str, str]:
    """Return the aggregate expressions for a column's moments, keyed by output name.

    ``sum_squares`` is the sum of squared deviations from the mean. It is exactly zero for a constant
    group, where floating-point error could otherwise produce a nonzero variance.
    """
    value_expr = as_double(column)
    return {
        "num_rows": "count(*)",
        "num_values": f"count({value_expr})",
        "mean_value": f"avg({value_expr})",
        "sum_squares": f"if(min({value_expr}) < max({value_expr}), var_pop({value_expr}) * count({value_expr}), 0D)",
        "min_value": f"min({value_expr})",
        "max_value": f"max({value_expr})",
    }


def group_moments(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the moments of a column for each group, including groups with a null key."""
    return df.groupBy(*quote_all(keys)).agg(
        *aliased_columns(**moment_aggregates(column))
    )


def merge_moments(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge the moments of two batches using the pairwise update of Chan, Golub and LeVeque (1979)."""
    between_sum_squares = "pow(max(mean_value) - min(mean_value), 2) * min(num_values) * max(num_values) / sum(num_values)"
    grouped = left_df.unionByName(right_df).groupBy(*quote_all(keys))
    return grouped.agg(
        *aliased_columns(
            num_rows="sum(num_rows)",
            num_values="sum(num_values)",
            mean_value="try_divide(sum(mean_value * num_values), sum(num_values))",
            sum_squares=f"if(min(min_value) < max(max_value), sum(sum_squares) + {between_sum_squares}, 0D)",
            min_value="min(min_value)",
            max_value="max(max_value)",
        )
    )
