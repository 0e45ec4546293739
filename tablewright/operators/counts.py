"""Value counts, binning and histograms."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.bins import (
    bin_index,
    interval_label,
    left_closed_edges,
    right_closed_edges,
)
from tablewright.functions.missing import as_double, value_of
from tablewright.functions.sql import array_of, lookup, aliased_columns
from tablewright.operators.columns import (
    categorical_columns,
    get_fields,
    resolve_column_names,
    numeric_columns,
    unpivot_numeric_columns,
)
from tablewright.operators.ordering import with_global_row_number
from tablewright.workspace import create_constant_table

DEFAULT_NUM_BINS = 10


def cut(df: DataFrame, column: str, edges: Sequence[float], name: str) -> DataFrame:
    """Add a column with the label of each value's right-closed bin, or null for values outside the edges."""
    return df.withColumn(name, F.expr(interval_label(as_double(column), edges)))


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``num_rows`` for each ``column_name`` and non-missing ``value``, cast to string.

    Defaults to the categorical columns.
    """
    columns = categorical_columns(df) if columns is None else columns
    strings_expr = array_of(
        f"string({value_of(field)})" for field in get_fields(df, columns)
    )
    unpivoted_df = df.selectExpr(
        f"posexplode(CAST({strings_expr} AS array<string>)) AS (column_index, value)"
    )
    counts_df = (
        unpivoted_df.filter("value IS NOT NULL")
        .groupBy("column_index", "value")
        .agg(*aliased_columns(num_rows="count(*)"))
    )
    return resolve_column_names(counts_df, columns)


def ranked_value_counts(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``value_counts`` with each value's ``frequency_rank`` within its column, breaking ties by value.

    A column can have as many distinct values as rows, so ranks come from a distributed sort rather than
    a window partitioned by column.
    """
    numbered_df = with_global_row_number(
        value_counts(df, columns),
        ["column_name", F.desc("num_rows"), "value"],
        "_position",
    )
    column_offsets_df = numbered_df.groupBy("column_name").agg(
        *aliased_columns(_start="min(_position)")
    )
    return numbered_df.join(F.broadcast(column_offsets_df), "column_name").selectExpr(
        "column_name", "value", "num_rows", "_position - _start + 1 AS frequency_rank"
    )


def histogram(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = DEFAULT_NUM_BINS
) -> DataFrame:
    """Count each numeric column's values in equal-width, left-closed bins. The last bin includes the maximum.

    The result has ``column_name``, ``bin``, ``lower_edge``, ``upper_edge`` and ``num_rows``. Empty
    bins are included, and a column with no values produces no rows.
    """
    return _bin_counts(df, columns, bins, right_closed=False)


def binned_value_counts(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = DEFAULT_NUM_BINS
) -> DataFrame:
    """Like ``histogram``, but with right-closed bins. The first bin starts just below the minimum."""
    return _bin_counts(df, columns, bins, right_closed=True)


def distributions(df: DataFrame, bins: int = DEFAULT_NUM_BINS) -> DataFrame:
    """Return each column's distribution, with one ``item`` per histogram bin (numeric) or distinct value (categorical)."""
    histogram_df = histogram(df, bins=bins).selectExpr(
        "column_name", "string(bin) AS item", "lower_edge", "upper_edge", "num_rows"
    )
    return histogram_df.unionByName(
        value_counts(df).withColumnRenamed("value", "item"), allowMissingColumns=True
    )


def _bin_counts(
    df: DataFrame, columns: Sequence[str] | None, bins: int, right_closed: bool
) -> DataFrame:
    """Bin all columns in two passes: one to find each column's min and max, and one to count values per bin."""
    columns = numeric_columns(df) if columns is None else columns
    compute_edges = right_closed_edges if right_closed else left_closed_edges
    bounds_df = (
        unpivot_numeric_columns(df, columns)
        .groupBy("column_index")
        .agg(*aliased_columns(low="min(value)", high="max(value)"))
    )
    edges = {
        columns[index]: compute_edges(low, high, bins)
        for index, low, high in sorted(bounds_df.collect())
    }
    non_empty_cols = list(edges)
    edges_expr = lookup(list(edges.values()), "column_index", "array<double>")
    binned_df = (
        unpivot_numeric_columns(df, non_empty_cols)
        .selectExpr("*", f"{edges_expr} AS edges")
        .selectExpr(
            "column_index", f"{bin_index('value', 'edges', bins, right_closed)} AS bin"
        )
    )
    counts_df = binned_df.groupBy("column_index", "bin").agg(
        *aliased_columns(num_rows="count(*)")
    )
    all_bins_df = create_constant_table(
        df.sparkSession,
        [
            (index, bin_number, *interval)
            for index, name in enumerate(non_empty_cols)
            for bin_number, interval in enumerate(pairwise(edges[name]))
        ],
        "column_index int, bin int, lower_edge double, upper_edge double",
    )
    # Safe to broadcast: there is at most one row per column and bin.
    joined_df = all_bins_df.join(
        F.broadcast(counts_df), ["column_index", "bin"], "left"
    )
    return resolve_column_names(joined_df.fillna({"num_rows": 0}), non_empty_cols)
