"""Tests for the shared checkpoint directory, versioned tables and keyed tables."""

import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tablewright import workspace
from tablewright.sources.formats import LosslessCsv, Parquet
from tablewright.sources.keyed import KeyedTable
from tests.helpers import assert_same_rows, column, rows


def make_failing_df(spark):
    return spark.range(100).selectExpr(
        "if(id < 90, id, raise_error('stopped')) AS id", "id AS version"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = workspace.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_temporary_copy_cleans_up_only_its_own_files(spark):
    source_df = workspace.materialize(spark.range(3))
    shared_dir = Path(workspace.get_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    with workspace.temporary_copy(source_df) as copy_df:
        assert copy_df.count() == 3
    assert set(shared_dir.iterdir()) == paths_before and source_df.count() == 3


@pytest.mark.parametrize("num_rows, is_written", [(0, False), (10, False), (11, True)])
def test_pin_inlines_small_results_and_materializes_large_ones(
    spark, monkeypatch, num_rows, is_written
):
    monkeypatch.setattr(workspace, "MAX_PINNED_ROWS", 10)
    pinned_df = workspace.pin(spark.range(num_rows))
    assert (sorted(column(pinned_df, "id")), bool(pinned_df.inputFiles())) == (
        list(range(num_rows)),
        is_written,
    )


@pytest.mark.parametrize(
    "table_format", [Parquet(), LosslessCsv()], ids=["parquet", "csv"]
)
def test_missing_manifest_causes_cache_miss(spark, outputs, table_format):
    cache = outputs.table("cache", table_format)
    cache.write(spark.range(5))
    (Path(cache.current().folder) / "_manifest.json").unlink()
    with pytest.raises(FileNotFoundError):
        cache.read()
    assert cache.read_or_compute(lambda: spark.range(2)).count() == 2
    assert cache.read_or_compute(pytest.fail).count() == 2


def test_failed_write_preserves_previous_version(spark, outputs):
    outputs.deliver("result", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        outputs.deliver("result", make_failing_df(spark))
    assert outputs.read("result").count() == 2
    assert (
        outputs.deliver("result", spark.range(3)).count()
        == outputs.read("result").count()
        == 3
    )


def test_keyed_table_applies_upserts_and_deletes_across_compactions(table, outputs):
    keyed_table, expected = KeyedTable(outputs.table("keyed"), "id", max_changes=2), {}
    for batch in (
        {1: "a", 2: "b", 9: None},
        {2: "c", 3: "d"},
        {1: None, 2: "e"},
        {1: "f", 3: None},
        {},
        {2: None},
    ):
        keyed_table.apply(
            table("id int, value string", *batch.items()), remove_where="value IS NULL"
        )
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert dict(rows(keyed_table.read())) == expected
    assert [
        version.manifest["full_copy"] for version in keyed_table.storage.versions()
    ] == [False, False, True] * 2


def test_merge_latest_is_idempotent(table, outputs):
    schema = "id int, error double, day date"
    order_by = ["day", "error"]
    may = datetime.date(2017, 5, 1)
    june = datetime.date(2017, 6, 1)
    first_batch = table(
        schema, (1, 0.1, may), (2, None, may), (3, 0.3, june), (4, 0.4, may)
    )
    second_batch = table(
        schema,
        (1, -0.5, june),
        (2, -0.2, may),
        (3, 9.0, None),
        (4, 0.4, may),
        (5, None, None),
    )
    keyed_table = KeyedTable(outputs.table("latest"), "id")
    for batch in (first_batch, second_batch, first_batch, second_batch):
        keyed_table.merge_latest(batch, order_by)
    assert keyed_table.storage.read().isEmpty()
    assert_same_rows(
        keyed_table.read(),
        [
            (1, -0.5, june, "updated"),
            (2, -0.2, may, "updated"),
            (3, 0.3, june, "loaded"),
            (4, 0.4, may, "loaded"),
            (5, None, None, "inserted"),
        ],
    )


def test_failed_merge_can_be_retried(spark, table, outputs):
    keyed_table = KeyedTable(outputs.table("latest"), "id")
    keyed_table.merge_latest(table("id bigint, version bigint", (1, 0)), ["version"])
    with pytest.raises(Exception, match="stopped"):
        keyed_table.merge_latest(make_failing_df(spark), ["version"])
    assert rows(keyed_table.read()) == [(1, 0, "loaded")]
    keyed_table.merge_latest(table("id bigint, version bigint", (1, 1)), ["version"])
    assert rows(keyed_table.read()) == [(1, 1, "updated")]
