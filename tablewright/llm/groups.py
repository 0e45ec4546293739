"""Group operations for skewed data, where a single key may hold a third of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.sql import is_in, aliased_columns, struct_of
from tablewright.operators.joins import find_hot_keys, join_group_stats
from tablewright.workspace import Store


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, **aggregates: str
) -> DataFrame:
    """Add fixed-size group aggregates to each row, for skewed data with many tiny groups and a few huge ones.

    A window shuffles every row once, whereas an aggregation plus a join would shuffle it twice. The few hot
    keys are pre-aggregated and broadcast, and their rows are salted in the window to avoid skew.

    Args:
        spread_by: SQL expressions that distinguish rows with the same key, hashed to form the salt.
    """
    hot_rows = rows.filter(
        is_in(key, [value for (value,) in find_hot_keys(rows, [key])])
    )
    hot_stats = hot_rows.groupBy(key).agg(
        *aliased_columns(summary=struct_of(**aggregates))
    )
    salted_window = (
        f"OVER (PARTITION BY {key}, if(summary IS NULL, 0, hash({spread_by})))"
    )
    exprs = {
        name: f"coalesce(summary.{name}, {aggregate} {salted_window})"
        for name, aggregate in aggregates.items()
    }
    return rows.join(F.broadcast(hot_stats), key, "left").select(
        *rows.columns, *aliased_columns(**exprs)
    )


def with_salted_blocks(
    rows: DataFrame, keys: Sequence[str], spread_by: str, row_load: str, store: Store
) -> DataFrame:
    """Add ``block`` and ``num_blocks`` columns that split each key's rows into salted blocks of bounded size.

    Args:
        spread_by: SQL expressions that distinguish rows with the same key, hashed to form the salt.
        row_load: SQL expression for the fraction of a block that one row fills.
    """
    counts = (
        rows.groupBy(*keys)
        .agg(*aliased_columns(num_blocks=f"int(ceil(sum({row_load})))"))
        .filter("num_blocks > 1")
    )
    with_counts = join_group_stats(rows, store(counts), keys, "left").fillna(
        {"num_blocks": 1}
    )
    return with_counts.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), num_blocks)) AS block"
    )
