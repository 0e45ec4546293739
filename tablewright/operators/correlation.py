"""Pairwise Pearson and Spearman correlations, using exact ranks at any scale."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame

from tablewright.concurrency import run_concurrently
from tablewright.functions.distributions import t_two_sided_p_value
from tablewright.functions.missing import as_double
from tablewright.functions.sql import array_of, double, aliased_columns, quote
from tablewright.operators.columns import unpivot_numeric_columns
from tablewright.operators.filters import filter_not_null
from tablewright.operators.joins import join_group_stats
from tablewright.operators.ordering import with_running_total
from tablewright.workspace import Store, create_constant_table, scratch_tables

ColumnPair = tuple[str, str]

# Correlations this close to 1 or -1 are treated as exact, since the difference is only rounding error.
_ROUNDING_TOLERANCE = 1e-14


def correlate(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations and two-sided p-values for every pair of columns.

    Each pair uses the rows where both values are present, and ties get their average rank. All four results
    are null with fewer than three rows or a constant column. Pairs that need the same null filter share
    their scans, as do all pairs of columns with no missing values.

    Args:
        key: Unique key column, used to pivot each row's ranks back into a single row.
    """
    columns = sorted(columns)
    num_rows, *counts = df.selectExpr(
        "count(*)", *(f"count({as_double(name)})" for name in columns)
    ).first()
    cols_with_nulls = {name for name, count in zip(columns, counts) if count < num_rows}
    pairs_by_null_cols = defaultdict(list)
    for pair in combinations(columns, 2):
        pairs_by_null_cols[
            tuple(name for name in pair if name in cols_with_nulls)
        ].append(pair)
    rows = [
        row
        for null_cols, pairs in pairs_by_null_cols.items()
        for row in _pearson_and_spearman(filter_not_null(df, null_cols), key, pairs)
    ]
    schema = "column_a string, column_b string, num_rows bigint, pearson_r double, spearman_r double"
    return create_constant_table(df.sparkSession, rows, schema).selectExpr(
        "* EXCEPT (spearman_r)",
        f"{_p_value_expr('pearson_r')} AS pearson_p",
        "spearman_r",
        f"{_p_value_expr('spearman_r')} AS spearman_p",
    )


def _pearson_and_spearman(
    non_null_df: DataFrame, key: str, pairs: Sequence[ColumnPair]
) -> list[tuple]:
    columns = sorted({name for pair in pairs for name in pair})
    with scratch_tables(non_null_df.sparkSession) as store:
        (num_rows, pearson), (_, spearman) = run_concurrently(
            non_null_df.sparkSession,
            lambda: _pearson(non_null_df, columns),
            lambda: _pearson(_average_ranks(non_null_df, key, columns, store), columns),
        )
    return [(*pair, num_rows, pearson.get(pair), spearman.get(pair)) for pair in pairs]


def _average_ranks(
    df: DataFrame, key: str, columns: Sequence[str], store: Store
) -> DataFrame:
    """Replace values with their average ranks.

    Ranks continue from one column to the next; the constant offset does not affect correlations.
    """
    unpivoted_df = unpivot_numeric_columns(df, columns, carry=[key])
    counts_df = store(unpivoted_df.groupBy("column_index", "value").count())
    running_totals_df = with_running_total(
        counts_df, ["column_index", "value"], "count", "_total", store
    )
    ranks_df = store(
        running_totals_df.selectExpr(
            "column_index", "value", "_total - (count - 1) / 2 AS _rank"
        )
    )
    pivot_exprs = {
        name: f"max(if(column_index = {index}, _rank, NULL))"
        for index, name in enumerate(columns)
    }
    return store(
        join_group_stats(unpivoted_df, ranks_df, ["column_index", "value"])
        .groupBy(quote(key))
        .agg(*aliased_columns(**pivot_exprs))
    )


def _pearson(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[ColumnPair, float]]:
    """Return the row count and the Pearson correlation of each pair for which it is defined.

    Values are centred first to avoid losing precision with large offsets.
    """
    means_expr = array_of(
        f"if(min({value}) < max({value}), avg({value}), NULL)"
        for value in map(as_double, columns)
    )
    num_rows, means = df.selectExpr("count(*)", means_expr).first()
    centred_exprs = {
        name: f"({as_double(name)} - {double(mean)})"
        for name, mean in zip(columns, means)
        if mean is not None
    }
    if num_rows < 3 or len(centred_exprs) < 2:
        return num_rows, {}
    pairs = list(combinations_with_replacement(centred_exprs, 2))
    dot_products = dict(
        zip(
            pairs,
            df.selectExpr(
                *(f"sum({centred_exprs[a]} * {centred_exprs[b]})" for a, b in pairs)
            ).first(),
        )
    )
    norms = {
        name: math.sqrt(dot_products[name, name])
        for name in centred_exprs
        if dot_products[name, name] > 0
    }
    correlations = {
        (a, b): dot_products[a, b] / norms[a] / norms[b]
        for a, b in combinations(norms, 2)
    }
    return num_rows, {
        pair: math.copysign(1, r) if abs(r) > 1 - _ROUNDING_TOLERANCE else r
        for pair, r in correlations.items()
    }


def _p_value_expr(r: str) -> str:
    t_statistic = f"{r} * sqrt((num_rows - 2) / (1 - {r} * {r}))"
    return f"if(abs({r}) = 1, 0D, {t_two_sided_p_value(t_statistic, 'num_rows - 2')})"
