"""Tests for retries of tasks that fail after processing their rows, simulating executor loss."""

import pytest

from tablewright.llm import near_dedup, packing, warc
from tests.helpers import assert_same_rows
from tests.llm.test_packing import assert_well_packed
from tests.operators.test_lost_work import fail_first_task_attempt


@pytest.fixture
def docs(spark):
    """Return 20 groups of five near-duplicate texts that differ only in their last word."""
    text_expr = "concat_ws(' ', transform(sequence(1, 40 + id % 20), n -> md5(concat(n, ':', id % 20))), string(id))"
    return spark.range(100, numPartitions=3).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )


def test_writes_each_warc_page_exactly_once_after_retry(spark, docs, tmp_path):
    warc.write_warc(
        fail_first_task_attempt(
            docs.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
        ),
        str(tmp_path),
    )
    assert_same_rows(
        warc.read_warc(spark, str(tmp_path)).selectExpr("page_id", "string(payload)"),
        docs,
    )


def test_near_duplicates_are_unchanged_after_retry(docs):
    components_df = near_dedup.near_duplicates(fail_first_task_attempt(docs)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(components_df, [(doc_id, doc_id % 20) for doc_id in range(100)])


def test_packs_each_chunk_exactly_once_after_retry(docs):
    packed = packing.pack_sequences(
        fail_first_task_attempt(docs.selectExpr("doc_id", "length(text) AS length")),
        8000,
    ).toPandas()
    assert sorted(packed.doc_id) == list(range(100))
    assert_well_packed(packed, 8000)
