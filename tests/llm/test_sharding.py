"""Sharding preserves all rows, approximates the target capacities and minimises data movement."""

import numpy as np
import pytest

from tablewright import cli
from tablewright.llm.__main__ import COMMANDS
from tablewright.llm.sharding import ROW_SIZE_EXPR, ShardedCorpus, ShardSettings
from tests.helpers import assert_same_rows, column


@pytest.fixture
def corpus(spark, tmp_path):
    return ShardedCorpus(spark, str(tmp_path / "sharded corpus"))


@pytest.fixture
def docs(spark):
    """Skewed documents: one hot text makes up a third of the rows, and every other text appears twice."""
    text_expr = "if(id % 3 = 0, repeat('hot ', 25), repeat(md5(string(id DIV 3)), 1 + id DIV 3 % 5))"
    return spark.range(9000).selectExpr("id AS doc_id", f"{text_expr} AS text")


def collect_shard_assignments(corpus):
    """Assert that each shard's slots are contiguous from 0, and return the rows indexed by ``doc_id``."""
    pdf = corpus.read().selectExpr("*", f"{ROW_SIZE_EXPR} AS bytes").toPandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )
    return pdf.set_index("doc_id").sort_index()


@pytest.mark.parametrize("capacities", [[1] * 6, [3, 0, 1]])
def test_reshard_matches_capacities_and_minimises_bytes_moved(corpus, docs, capacities):
    corpus.create(docs, [1] * 4, ShardSettings(file_bytes=30_000))
    before = collect_shard_assignments(corpus)
    old_files = set(column(corpus.layout(), "file"))
    transfers = corpus.reshard(capacities)
    after = collect_shard_assignments(corpus)
    total_bytes = before.bytes.sum()
    assert len(after) == 9000 and after.text.equals(before.text)

    target_sizes = (
        np.pad(capacities, (0, 6 - len(capacities))) / sum(capacities) * total_bytes
    )
    old_sizes, new_sizes = (
        np.bincount(pdf.shard, pdf.bytes, 6) for pdf in (before, after)
    )
    np.testing.assert_allclose(new_sizes, target_sizes, atol=0.001 * total_bytes)
    moved = after.bytes[after.shard != before.shard].sum()
    assert (
        moved
        == sum(column(transfers, "bytes"))
        <= np.maximum(old_sizes - target_sizes, 0).sum() + 0.002 * total_bytes
    )
    assert len(old_files & set(column(corpus.layout(), "file"))) > len(old_files) / 3
    assert (after[after.text != "hot " * 25].groupby("text").shard.nunique() == 1).all()


def test_reshard_prefers_cheap_transfers_and_is_idempotent(corpus, docs):
    corpus.create(docs, [1, 1])
    rack_aware_costs = np.array([[0, 9, 9, 1], [9, 0, 1, 9]])
    route_bytes = (
        corpus.reshard([1] * 4, rack_aware_costs)
        .toPandas()
        .groupby(["old_shard", "new_shard"])
        .bytes.sum()
    )
    assert route_bytes[0, 3] + route_bytes[1, 2] > 0.98 * route_bytes.sum()
    files = set(column(corpus.layout(), "file"))
    assert (
        corpus.reshard([1] * 4).count() == 0
        and set(column(corpus.layout(), "file")) == files
    )


def test_edge_case_rows_are_stored_unchanged(corpus, odd_docs):
    corpus.create(odd_docs, [1, 1])
    corpus.reshard([1, 1, 1])
    assert collect_shard_assignments(corpus).shard.nunique() == 3
    assert_same_rows(
        corpus.read().drop("shard", "slot"), odd_docs.drop("shard", "slot")
    )


def test_cli_stores_and_reshards_documents(small_data, tmp_path, outputs):
    shard_args = ["--folder", str(tmp_path / "shards"), "--num-shards"]
    cli.main(["store_in_shards", "--data-dir", small_data, *shard_args, "3"], COMMANDS)
    cli.main(
        ["reshard_documents", "--output-dir", outputs.folder, *shard_args, "2"],
        COMMANDS,
    )
    assert set(column(outputs.read("reshard_documents"), "shard")) == {0, 1}


def test_empty_input_produces_empty_shards(corpus, no_docs):
    corpus.create(no_docs, [1, 1])
    assert corpus.reshard([1] * 3).count() == corpus.read().count() == 0
    with pytest.raises(ValueError, match="one must be positive"):
        corpus.reshard([0, 0])
