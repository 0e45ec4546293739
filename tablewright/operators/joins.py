"""Skew-tolerant equi-joins that broadcast only tables known to be small."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablewright.functions.sql import (
    all_of,
    is_in,
    literal,
    aliased_columns,
    quote,
    quote_all,
)
from tablewright.operators.columns import select_columns
from tablewright.workspace import (
    materialize,
    repartition_for_parallelism,
    get_parallelism,
)

MAX_BROADCAST_BYTES = 16 * 2**20

# Hot keys are detected by sampling this fraction of the rows. A key is a candidate if it reaches
# the minimum count in the sample, and the most frequent candidates are joined separately.
HOT_KEY_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_SAMPLE_COUNT = 10
MAX_HOT_KEYS = 1000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is very large when unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the table is known to be small enough to broadcast."""
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def decode(df: DataFrame, lookup_tables: Iterable[DataFrame]) -> DataFrame:
    """Left join lookup tables to add descriptions of coded columns. Null or unknown codes yield null.

    The first column of each lookup table must be unique and named after the column it decodes.
    """
    columns = df.columns
    for lookup_df in lookup_tables:
        code_column, *description_columns = lookup_df.columns
        df = join_group_stats(df, lookup_df, [code_column], "left")
        columns = columns + description_columns
    return select_columns(df, columns)


def join_group_stats(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join group statistics to each row, using a broadcast join if they are small and ``join_skewed`` otherwise."""
    if is_broadcastable(summary):
        return rows.join(F.broadcast(summary), list(keys), how)
    return join_skewed(rows, summary, keys, how)


def join_skewed(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    frequencies_from: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join an arbitrarily skewed fact table to a dimension table with a small, bounded number of rows per key.

    Fact rows with hot keys are not shuffled by key alone. The matching dimension rows are materialized,
    then broadcast if they are small or joined with salting otherwise. All other fact rows use a regular
    join, in which no key can exceed about ``1 / MAX_HOT_KEYS`` of the rows. Hot key detection only
    affects how rows are routed; the result is the same as a plain join.

    Args:
        frequencies_from: a table to sample for hot keys instead, if the fact table is expensive to compute.
        spread_by: columns that distinguish fact rows with the same key. Set this when dimension rows are
            much wider than fact rows, so that hot key rows are repartitioned before the join widens them.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"the join must be inner or left, not {how!r}")
    keys = list(keys)
    sample_source_df = fact_df if frequencies_from is None else frequencies_from
    hot_keys = (
        [] if _will_auto_broadcast(dim_df) else find_hot_keys(sample_source_df, keys)
    )
    if not hot_keys:
        return fact_df.join(dim_df, keys, how)
    # Use one IN list per column so the predicate is pushed down to the file scans on both sides.
    is_hot = all_of(
        is_in(quote(key), dict.fromkeys(values))
        for key, values in zip(keys, zip(*hot_keys))
    )
    hot_fact_df = fact_df.filter(is_hot)
    hot_dim_df = materialize(dim_df.filter(is_hot))
    if is_broadcastable(hot_dim_df):
        hot_joined_df = (
            repartition_for_parallelism(hot_fact_df, spread_by)
            if spread_by
            else hot_fact_df
        ).join(F.broadcast(hot_dim_df), keys, how)
    else:
        hot_joined_df = _join_salted(hot_fact_df, hot_dim_df, keys, how)
    return (
        fact_df.filter(f"({is_hot}) IS NOT TRUE")
        .join(dim_df, keys, how)
        .unionByName(hot_joined_df)
    )


def _join_salted(
    fact_df: DataFrame, dim_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with round-robin salts, which spread even identical fact rows, replicating the dimension per salt."""
    num_salts = get_parallelism(fact_df.sparkSession)
    # Materialize the salts, since a retried task might assign them differently.
    salted_df = materialize(
        fact_df.selectExpr(
            "*", f"int(pmod(monotonically_increasing_id(), {num_salts})) AS _salt"
        )
    )
    replicated_df = dim_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _will_auto_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Return the most frequent keys in a sample, enough that no other key can exceed one task's share of rows."""
    quoted_keys = quote_all(keys)
    sample_df = (
        df.select(*quoted_keys)
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .filter(all_of(f"{name} IS NOT NULL" for name in quoted_keys))
    )
    key_counts_df = sample_df.groupBy(*quoted_keys).agg(
        *aliased_columns(_sightings="count(*)")
    )
    hot_keys_df = key_counts_df.filter(
        f"_sightings >= {MIN_HOT_KEY_SAMPLE_COUNT}"
    ).orderBy(F.desc("_sightings"), *quoted_keys)
    return (
        hot_keys_df.limit(max(MAX_HOT_KEYS, get_parallelism(df.sparkSession)))
        .drop("_sightings")
        .collect()
    )


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Add a uniqueness check that fails any action if a key is duplicated, for example by join fan-out.

    The check is part of the query plan. After a join on the same key it needs no extra shuffle.
    """
    quoted_key = quote(key)
    error_message = f"concat({literal(f'{key} comes more than once: ')}, coalesce(string({quoted_key}), 'null'))"
    counted_df = df.selectExpr(
        "*", f"count(*) OVER (PARTITION BY {quoted_key}) AS _occurrences"
    )
    return counted_df.filter(
        f"assert_true(_occurrences = 1, {error_message}) IS NULL"
    ).drop("_occurrences")
