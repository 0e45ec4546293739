"""Aggregations for box plots and scatter plots, small enough to plot regardless of input size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tablewright.functions.bins import bin_index, left_closed_edges
from tablewright.functions.missing import as_double
from tablewright.functions.sql import double, lookup, aliased_columns, quote_all
from tablewright.operators.columns import resolve_column_names, unpivot_numeric_columns
from tablewright.operators.counts import DEFAULT_NUM_BINS
from tablewright.operators.filters import filter_not_null
from tablewright.operators.joins import join_group_stats
from tablewright.operators.outliers import IQR_MULTIPLIER
from tablewright.operators.quantiles import (
    QUARTILES,
    group_quartiles,
    select_group_values,
)
from tablewright.workspace import pin

QuartileMethod = Callable[[DataFrame, Sequence[str], str], DataFrame]


def boxplot_stats(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quartile_method: QuartileMethod = group_quartiles,
) -> DataFrame:
    """Compute the row count, quartiles, whiskers and outlier (flier) count of a column for each group.

    Each whisker is the most extreme value on or within its IQR fence, clamped so that it never falls inside
    the box. A value is therefore outside the whiskers if and only if it is beyond the fences.
    """
    group_cols = quote_all(keys)
    quartiles_df = pin(
        quartile_method(df, keys, column).select(*group_cols, *QUARTILES)
    )
    fence_offset = f"{double(IQR_MULTIPLIER)} * (q3 - q1)"
    is_low_outlier = f"value < q1 - {fence_offset}"
    is_high_outlier = f"value > q3 + {fence_offset}"
    values = join_group_stats(select_group_values(df, keys, column), quartiles_df, keys)
    return values.groupBy(*group_cols).agg(
        *aliased_columns(
            num_rows="count(*)",
            **{name: f"min({name})" for name in QUARTILES},
            whisker_low=f"min(if({is_low_outlier}, q1, least(value, q1)))",
            whisker_high=f"max(if({is_high_outlier}, q3, greatest(value, q3)))",
            num_fliers=f"count_if({is_low_outlier} OR {is_high_outlier})",
        )
    )


def scatter_density(
    df: DataFrame,
    x_columns: Sequence[str],
    y_column: str,
    by: Sequence[str] = (),
    bins: int = DEFAULT_NUM_BINS,
) -> DataFrame:
    """Compute a 2D histogram of ``y_column`` against each of ``x_columns``, as a substitute for a scatter plot.

    Each chart has its own grid of left-closed bins, covering the rows where both values are present. Groups
    in ``by``, including null, are counted separately on the same grid so that they are comparable.
    Returns one row per non-empty cell, with its lower edges and ``num_rows``.
    """
    with_y = filter_not_null(df, [y_column]).selectExpr(
        "*", f"{as_double(y_column)} AS _y"
    )
    points = unpivot_numeric_columns(with_y, x_columns, carry=[*by, "_y"])
    bounds_df = points.groupBy("column_index").agg(
        *aliased_columns(x="array(min(value), max(value))", y="array(min(_y), max(_y))")
    )
    bounds = {row.column_index: row for row in bounds_df.collect()}

    def build_edges_expr(axis: str) -> str:
        column_indices = range(len(x_columns))
        edges = [
            left_closed_edges(*bounds[i][axis], bins) if i in bounds else None
            for i in column_indices
        ]
        return f"{lookup(edges, 'column_index', 'array<double>')} AS {axis}_edges"

    edge_exprs = [build_edges_expr("x"), build_edges_expr("y")]
    bin_cols = aliased_columns(
        x_bin=bin_index("value", "x_edges", bins),
        y_bin=bin_index("_y", "y_edges", bins),
    )
    counts = (
        points.selectExpr("*", *edge_exprs)
        .groupBy("column_index", *quote_all(by), *bin_cols)
        .count()
    )
    return resolve_column_names(
        counts.selectExpr("*", *edge_exprs), x_columns, "x_column"
    ).selectExpr(
        "x_column",
        *quote_all(by),
        "x_bin",
        "y_bin",
        "x_edges[x_bin] AS x_lower",
        "y_edges[y_bin] AS y_lower",
        "count AS num_rows",
    )
