"""Tests for skewed joins, per-key aggregations and row ordering."""

import datetime
import hashlib
import math

import pytest
from pyspark.errors import PySparkException

from tablewright.operators import grouping, joins, ordering
from tablewright.workspace import materialize
from tests.helpers import assert_same_rows, column, physical_plan, rows

JANUARY = datetime.date(2017, 1, 1)
JUNE = datetime.date(2017, 6, 1)


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows have hot key 7 and a sixth have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 > 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_matches_plain_join_and_spreads_hot_key(
    spark, facts, without_broadcasts, how
):
    dim_df = spark.range(20_000).selectExpr("int(id) AS key", "-id AS attribute")
    joined = joins.join_skewed(facts.repartition(6, "id"), dim_df, ["key"], how)
    assert_same_rows(joined, facts.join(dim_df, "key", how))
    hot_key_partitions = joined.selectExpr(
        "key", "spark_partition_id() AS task"
    ).filter("key = 7")
    assert len(set(column(hot_key_partitions, "task"))) == 6


def test_hot_key_filter_is_pushed_down_and_join_is_salted_above_broadcast_limit(
    spark, facts, without_broadcasts, monkeypatch
):
    keys_df = materialize(facts.select("key"))
    dim_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    assert "EqualTo(key,7)" in physical_plan(
        joins.join_skewed(keys_df, dim_df, ["key"])
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    salted = joins.join_skewed(keys_df, dim_df, ["key"], "left")
    assert "Broadcast" not in physical_plan(salted) and "_salt" in physical_plan(salted)
    assert_same_rows(salted, keys_df.join(dim_df, "key", "left"))


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_parquet_row_index_is_contiguous_across_files(
    spark, without_broadcasts, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(ordering, "_FILE_GROUPS", 5)
    indexed = ordering.with_parquet_row_index(
        materialize(spark.range(1000, numPartitions=37)), "number"
    )
    assert (
        sorted(column(indexed, "number"))
        == sorted(column(indexed, "id"))
        == list(range(1000))
    )


def test_group_stats_are_broadcast_only_below_size_limit(
    spark, facts, without_broadcasts, monkeypatch
):
    group_stats = spark.range(1000).selectExpr("id AS key", "-id AS total")
    broadcast_join = joins.join_group_stats(facts, group_stats, ["key"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    shuffle_join = joins.join_group_stats(facts, group_stats, ["key"])
    assert "SortMergeJoin" not in physical_plan(
        broadcast_join
    ) and "SortMergeJoin" in physical_plan(shuffle_join)
    assert_same_rows(shuffle_join, broadcast_join)


def test_decode_keeps_rows_with_null_and_unmatched_codes(table):
    encoded = table("id int, code int", (1, 1), (2, 9), (3, None))
    decoded = joins.decode(
        encoded, [table("code int, name string", (1, "one"), (2, "unused"))]
    )
    assert_same_rows(decoded, [(1, 1, "one"), (2, 9, None), (3, None, None)])


def test_require_unique_raises_on_duplicate_key(table):
    assert joins.require_unique(table("id int", 1, 2), "id").count() == 2
    with pytest.raises(PySparkException, match="id comes more than once: 2"):
        joins.require_unique(table("id int", 1, 2, 2), "id").count()


def test_latest_row_column_max_and_max_date_aggregations_differ(table):
    sales = table(
        "id int, error double, day date",
        (1, 0.9, JANUARY),
        (1, 0.1, JUNE),
        (None, 0.5, JUNE),
    )
    assert rows(grouping.latest_per_key(sales, "id", ["day"])) == [(1, 0.1, JUNE)]
    assert rows(grouping.column_max_per_key(sales, "id")) == [(1, 0.9, JUNE)]
    assert_same_rows(
        grouping.max_date_per_key_value(sales, "id", "error", "day"),
        [(1, 0.9, JANUARY), (1, 0.1, JUNE)],
    )


def test_latest_per_key_ranks_null_and_nan_last(table):
    schema = "id int, error double, day date"
    sales = table(
        schema, (1, 9.0, None), (1, math.nan, JUNE), (1, -9.0, JUNE), (2, None, None)
    )
    assert_same_rows(
        grouping.latest_per_key(sales, "id", ["day", "error"]),
        [(1, -9.0, JUNE), (2, None, None)],
    )


def test_group_mean_ignores_missing_keys_and_values(table):
    df = table(
        "g double, x double",
        (1.0, 2.0),
        (1.0, math.nan),
        (2.0, None),
        (None, 1.0),
        (math.nan, 1.0),
    )
    assert_same_rows(
        grouping.group_mean(df, ["g"], {"mean": "x"}), [(1.0, 2, 2.0), (2.0, 1, None)]
    )


def test_sort_positions_are_contiguous_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(5000).selectExpr(
            "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id % 100 END AS x"
        )
        sorted_df = ordering.sort_rows(df, "x", "id")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sorted_df.inputFiles()) > 1
    expected = sorted(
        rows(df), key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
    )
    assert_same_rows(
        sorted_df, [(*row, position) for position, row in enumerate(expected, start=1)]
    )


def test_sampling_selects_rows_in_hash_order(spark):
    df = spark.range(5000).selectExpr("id", "id < 2 AS rare").repartition(5)
    ids_by_hash = sorted(
        range(5000), key=lambda id_: hashlib.md5(f"9:{id_}".encode()).hexdigest()
    )
    assert column(ordering.sample_n(df, "id", 7, seed=9), "id") == ids_by_hash[:7]
    sampled_ids = column(ordering.sample_per_group(df, "rare", "id", 3, seed=9), "id")
    assert sorted(sampled_ids) == sorted(
        [0, 1, *[id_ for id_ in ids_by_hash if id_ >= 2][:3]]
    )
