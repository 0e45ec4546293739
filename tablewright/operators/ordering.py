"""Sorting, previews, deterministic sampling and row numbering, without moving a table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.hashing import seeded_hash
from tablewright.functions.sql import lookup, aliased_columns, quote, quote_all
from tablewright.operators.columns import nan_to_null
from tablewright.operators.filters import filter_not_null
from tablewright.operators.joins import join_group_stats
from tablewright.workspace import Store, materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_NUMBER_BITS = 33

_FILE_GROUPS = 1024


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the lowest keys."""
    return df.orderBy(quote(key)).limit(n)


def sample_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement. The result does not depend on the table's physical layout."""
    hashed_df = df.selectExpr("*", f"{seeded_hash(seed, quote(key))} AS _draw")
    return hashed_df.orderBy("_draw", quote(key)).limit(n).drop("_draw")


def sample_per_group(
    df: DataFrame, group_column: str, key: str, n: int, seed: int
) -> DataFrame:
    """Sample up to ``n`` rows per group by hashing a unique key, as in ``sample_n``.

    Every row is ranked, but each task shuffles only its own top ``n`` rows per group, so a large group
    never ends up in a single task.
    """
    hash_expr = seeded_hash(seed, quote(key))
    ranked_df = filter_not_null(df, [group_column]).selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {quote(group_column)} ORDER BY {hash_expr}, {quote(key)}) AS _place",
    )
    return ranked_df.filter(f"_place <= {n}").drop("_place")


def sort_rows(
    df: DataFrame, column: str, key: str, descending: bool = True
) -> DataFrame:
    """Add each row's ``sort_position`` by one column, with missing values last and ties broken by key."""
    sort_fn = F.desc_nulls_last if descending else F.asc_nulls_last
    return with_global_row_number(
        nan_to_null(df), [sort_fn(quote(column)), quote(key)], "sort_position"
    )


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    store: Store = materialize,
) -> DataFrame:
    """Add a 1-based global row number. ``order_by`` must have no ties.

    The rows are range-partitioned, sorted and numbered within each partition. They are materialized
    before the partitions are counted, because recomputing the sort could choose different boundaries.
    """
    sorted_df = store(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS _slot")
    )
    partition_id_expr = f"int(shiftright(_slot, {_ROW_NUMBER_BITS}))"
    local_index_expr = f"(_slot & {2**_ROW_NUMBER_BITS - 1})"
    partition_sizes = dict(
        sorted_df.groupBy(F.expr(partition_id_expr)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number_expr = (
        f"{lookup(list(offsets), partition_id_expr, 'bigint')} + {local_index_expr}"
    )
    return sorted_df.select(
        *quote_all(df.columns), *aliased_columns(**{name: row_number_expr})
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    amount: str,
    name: str,
    store: Store = materialize,
) -> DataFrame:
    """Add the running total of an integer column. ``order_by`` must have no ties. See ``with_global_row_number``."""
    order_clause = ", ".join(quote_all(order_by))
    partitioned_df = store(
        df.repartitionByRange(*quote_all(order_by)).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    partition_sums = dict(partitioned_df.groupBy("_range").sum(amount).collect())
    offsets = accumulate(
        (
            partition_sums.get(partition_id, 0)
            for partition_id in range(max(partition_sums, default=0))
        ),
        initial=0,
    )
    local_total_expr = (
        f"sum({quote(amount)}) OVER (PARTITION BY _range ORDER BY {order_clause})"
    )
    total_expr = f"{lookup(list(offsets), '_range', 'bigint')} + {local_total_expr}"
    return partitioned_df.select(
        *quote_all(df.columns), *aliased_columns(**{name: total_expr})
    )


def with_parquet_row_index(parquet_df: DataFrame, name: str) -> DataFrame:
    """Add a 0-based row index to an unfiltered Parquet table, without shuffling its rows.

    The index is derived from the row's file and its position in that file, so it is stable across task retries.
    File offsets are a two-level prefix sum: within each of ``_FILE_GROUPS`` groups of files, then
    across the groups. At 16 bytes per file, the offsets are broadcast for up to a million files.
    """
    with_metadata_df = parquet_df.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _row"
    )
    row_count_check = "assert_true(count(*) = max(_row) + 1, 'the table is filtered, or two of its files share a hash')"
    file_counts_df = with_metadata_df.groupBy("_file").agg(
        *aliased_columns(_rows=f"if({row_count_check} IS NULL, count(*), NULL)")
    )
    local_offsets_df = file_counts_df.selectExpr(
        "*", f"pmod(_file, {_FILE_GROUPS}) AS _group"
    ).selectExpr(
        "*", "sum(_rows) OVER (PARTITION BY _group ORDER BY _file) - _rows AS _in_group"
    )
    group_counts_df = local_offsets_df.groupBy("_group").agg(
        *aliased_columns(_rows="sum(_rows)")
    )
    group_offsets_df = group_counts_df.selectExpr(
        "_group", "sum(_rows) OVER (ORDER BY _group) - _rows AS _before"
    )
    file_offsets_df = local_offsets_df.join(
        F.broadcast(group_offsets_df), "_group"
    ).selectExpr("_file", "_before + _in_group AS _first")
    joined_df = join_group_stats(
        with_metadata_df, materialize(file_offsets_df), ["_file"]
    )
    return joined_df.select(
        *quote_all(parquet_df.columns), *aliased_columns(**{name: "_first + _row"})
    )
