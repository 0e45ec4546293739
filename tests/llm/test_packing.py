"""Test token chunks against the reference tokenizer, and sequence packing against best-fit decreasing."""

import bisect
import os
import zlib

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tablewright.llm import jobs, packing, tokens
from tests.helpers import assert_same_rows, read_pandas


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


def reference_chunks(tokenizer_path: str, docs, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def count_best_fit_bins(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def assert_well_packed(packed, capacity: int) -> None:
    ordered = packed.sort_values("offset")
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        ordered.offset + ordered.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    assert (
        packed.sequence_id.nunique()
        <= 1.01 * count_best_fit_bins(packed.length, capacity) + 1
    )


def test_job_packs_same_token_ids_as_reference_tokenizer(
    spark, medium_data, tokenizer_path
):
    docs = read_pandas(medium_data, "documents")
    packed = jobs.pack_documents(spark, medium_data)
    expected = reference_chunks(tokenizer_path, zip(docs.doc_id, docs.text), 4096)
    assert_same_rows(
        packed.drop("sequence_id", "offset"),
        [(*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in expected],
    )
    assert_well_packed(packed.toPandas(), 4096)


LENGTH_DISTRIBUTIONS = {
    "even": "1 + pmod(hash(id), 1000)",
    "around a third": "250 + pmod(hash(id), 200)",
    "mostly single tokens": "if(id % 100 = 0, 499, 1)",
}


@pytest.mark.parametrize(
    "length", LENGTH_DISTRIBUTIONS.values(), ids=LENGTH_DISTRIBUTIONS
)
def test_packing_efficiency_matches_best_fit_decreasing(spark, length):
    packed = packing.pack_sequences(
        spark.range(5000).selectExpr("id", f"{length} AS length"), 1000
    ).toPandas()
    assert sorted(packed.id) == list(range(5000))
    assert_well_packed(packed, 1000)


def test_assigns_chunks_to_best_fit_bin_longest_first(table):
    packed = packing.pack_sequences(
        table("length int", 60, 70, 80, 25, 24, 15, 0, None), 100
    ).collect()
    sequence_ids = {row.length: row.sequence_id for row in packed}
    assert [sequence_ids[n] for n in (25, 24, 15, 0, None)] == [
        sequence_ids[70],
        sequence_ids[60],
        sequence_ids[80],
        None,
        None,
    ]


def test_edge_case_rows_round_trip_through_assembled_sequences(
    odd_docs, odd_rows, tokenizer_path
):
    packed = packing.pack_sequences(
        tokens.tokenize_and_split(odd_docs, tokenizer_path, 512, end_id=1), 512
    )
    expected = reference_chunks(tokenizer_path, [row[:2] for row in odd_rows], 512)
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    unpacked = [
        (doc_id, token_ids.tobytes())
        for row in packing.assemble_sequences(packed).collect()
        for doc_id, token_ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        )
    ]
    assert_same_rows(unpacked, [(chunk[0], chunk[-1]) for chunk in expected])


def test_built_sequences_contain_every_document(spark, small_data):
    sequences = jobs.build_sequences(spark, small_data).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == set(
        read_pandas(small_data, "documents").doc_id
    )
    assert all(len(row.ids) == 4 * sum(row.lengths) <= 4 * 4096 for row in sequences)


def test_empty_input_returns_no_rows(no_docs):
    assert jobs.pack_and_summarise(no_docs).count() == 0


def test_raises_when_chunk_exceeds_capacity(table):
    with pytest.raises(PySparkException, match="longer than 10 tokens"):
        packing.pack_sequences(table("length int", 11), 10)
