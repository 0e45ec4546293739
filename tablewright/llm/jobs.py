"""Corpus jobs over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables in a data directory."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.sql import double
from tablewright.llm import (
    exact_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    passages,
    pseudonyms,
    quality,
    sharding,
    tokens,
    warc,
)
from tablewright.sources.catalog import read_with_inferred_schema, table_path
from tablewright.workspace import new_temp_path

SOURCE_WEIGHT_CYCLE = (5.0, 2.0, 1.0)
QUALITY_THRESHOLD = 0.3
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"

STRICT_NEAR_DUPLICATES = near_dedup.NearDuplicateSettings(
    shingle_words=3, min_percent=85
)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

SECRET_CONFIG_KEY = "spark.tablewright.pseudonyms.secret"
DEMO_SECRET = "a published secret for trial runs"

_log = logging.getLogger(__name__)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to dictionary-compressed WARC archives, then read them back and return the record metadata."""
    warc_dir = f"{output_dir}/warc" if output_dir else new_temp_path(spark, "warc")
    warc.write_warc(read_with_inferred_schema(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(spark, warc_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix with source weights 5, 2, 1."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    mix_plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with format-preserving pseudonyms.

    The secret is read from the Spark config key ``spark.tablewright.pseudonyms.secret``.
    """
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
    rewritten = pseudonyms.pseudonymise(
        read_with_inferred_schema(spark, data_dir, "documents"), secret or DEMO_SECRET
    )
    return rewritten.select("doc_id", "text", "n_replaced", "kinds")


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit the compression-based quality classifier on the ``labels`` table, excluding the 20% holdout set."""
    return quality.fit_quality(
        docs,
        read_with_inferred_schema(spark, data_dir, "labels").filter(
            f"NOT {IS_HELD_OUT}"
        ),
    )


def score_quality(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score every document's quality and flag the 20% whose labels were held out from training."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    scored = fit_quality_model(spark, docs, data_dir).score(docs)
    prediction_expr = f"int(score >= {double(threshold)}) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", prediction_expr
    )


def find_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    return neighbours.build_index(embeddings).search(
        embeddings.filter(f"vec_id % {query_every} = 0")
    )


def find_exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring whitespace.

    If ``output_dir`` is set, the index is persisted there and later runs process only new files.
    """
    if output_dir:
        corpus_path = table_path(data_dir, "documents")
        decisions = exact_dedup.DuplicateIndex(
            spark, corpus_path, f"{output_dir}/duplicate_index"
        ).update()
    else:
        decisions = exact_dedup.exact_duplicates(
            read_with_inferred_schema(spark, data_dir, "documents")
        )
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 on three-word shingles."""
    return near_dedup.near_duplicates(
        read_with_inferred_schema(spark, data_dir, "documents"), STRICT_NEAR_DUPLICATES
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of text in an earlier document."""
    cleaned = passages.remove_repeated_passages(
        read_with_inferred_schema(spark, data_dir, "documents")
    )
    return cleaned.select("doc_id", "text", "removed_words", "spans")


def pack_and_summarise(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    summaries = _tokenize_documents(docs, tokenizer_dir).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )
    return packing.pack_sequences(summaries, SEQUENCE_TOKENS)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences using best-fit bin packing."""
    return pack_and_summarise(
        read_with_inferred_schema(spark, data_dir, "documents"), tokenizer_dir
    )


def build_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packed sequences, with their token ids and document boundaries."""
    chunks = _tokenize_documents(
        read_with_inferred_schema(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.assemble_sequences(packing.pack_sequences(chunks, SEQUENCE_TOKENS))


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokens.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def store_in_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    num_shards: int,
    max_shards: int = 256,
) -> None:
    """Write all documents to shards of equal byte size."""
    settings = sharding.ShardSettings(max_shards=max_shards)
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    sharding.ShardedCorpus(spark, folder).create(docs, [1] * num_shards, settings)


def reshard_documents(spark: SparkSession, folder: str, num_shards: int) -> DataFrame:
    """Reshard the stored corpus into ``num_shards`` shards of equal byte size and return each document's location."""
    corpus = sharding.ShardedCorpus(spark, folder)
    corpus.reshard([1] * num_shards)
    return corpus.read().selectExpr(
        "doc_id",
        f"{sharding.ROW_SIZE_EXPR} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
