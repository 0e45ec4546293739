"""Tests for exact deduplication: SQL parity, streaming index restarts and hash collisions."""

import re

import pandas as pd
import pytest

from tablewright.llm import exact_dedup, jobs, jobs_sql
from tests.helpers import assert_matches_sql, assert_same_rows, physical_plan

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_job_matches_sql_without_python_udfs(spark, medium_data):
    decisions_df = jobs.find_exact_duplicates(spark, medium_data)
    assert not re.search("Python|Arrow", physical_plan(decisions_df))
    assert_matches_sql(decisions_df, jobs_sql.EXACT_DUPLICATE_GROUPS, medium_data)


@pytest.mark.parametrize(
    "digest",
    [exact_dedup.SHA256, "substring(content, 1, 1)"],
    ids=["sha256", "colliding"],
)
def test_deduplicates_new_files_against_checkpointed_state(spark, tmp_path, digest):
    corpus_dir = tmp_path / "corpus"
    index_dir = tmp_path / "index"
    corpus_dir.mkdir()

    def ingest_file(filename: str, texts: dict):
        pd.DataFrame({"doc_id": list(texts), "text": list(texts.values())}).to_parquet(
            corpus_dir / filename
        )
        return (
            exact_dedup.DuplicateIndex(spark, str(corpus_dir), str(index_dir), digest)
            .update()
            .select(*DECISION_COLUMNS)
        )

    first_df = ingest_file(
        "first.parquet", {5: "a b", 4: "a\tb", 3: "ab", 2: "ac", 1: "a\xa0b"}
    )
    assert_same_rows(
        first_df,
        [
            (5, 4, 3, False),
            (4, 4, 3, True),
            (3, 4, 3, False),
            (2, 2, 1, True),
            (1, 1, 1, True),
        ],
    )
    second_df = ingest_file("second.parquet", {9: " a b ", 8: "ac"})
    duplicate_rows = [(doc_id, 9, 4, doc_id == 9) for doc_id in (3, 4, 5, 9)]
    assert_same_rows(
        second_df, [*duplicate_rows, (2, 2, 2, True), (8, 2, 2, False), (1, 1, 1, True)]
    )
    assert (
        "RocksDBStateStoreProvider"
        in (index_dir / "state" / "offsets" / "1").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_keeps_one_copy_of_heavily_skewed_text(spark, as_if_large):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'the same', string(id)) AS text"
    )
    groups = (
        exact_dedup.exact_duplicates(docs)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
    )
    assert_same_rows(groups.count(), [(1, 3000, True, 1), (1, 3000, False, 2999)])


def test_handles_edge_case_rows(odd_docs, odd_rows):
    deduplicated_df = exact_dedup.drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        [odd_rows[n] for n in (0, 4, 5, 7, 8, 9)],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0
