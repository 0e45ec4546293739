"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage.
All but the last preserve the input schema. ``sf_dir`` is the directory of source tables.

Every stage processes texts without truncation, passes extra columns through regardless of their names, and
returns empty output for empty input. Each docstring describes how nulls, ties and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm import exact_dedup, jobs, mixing, near_dedup
from tablewright.sources.catalog import read_with_inferred_schema
from tablewright.workspace import scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the compression classifier on the ``labels`` table and filter out the documents it rejects.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return jobs.fit_quality_model(spark, docs, sf_dir).keep_good(
        docs, jobs.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by smallest id.

    Null and blank texts form a single duplicate group. Duplicate rows are kept once.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity threshold 0.8 on five-word shingles).

    Rows with no words or a null id never match other rows. Duplicate rows are kept once.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample sources to match the cyclic weights 5, 2, 1. Upsampled rows keep their id.

    Null is treated as a separate source, null text has zero words, and duplicate rows are sampled together.
    """
    return mixing.mix(docs, mixing.cyclic_weights(docs, jobs.SOURCE_WEIGHT_CYCLE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all mixed rows, including duplicates, into training sequences. Null text becomes one end token."""
    return jobs.pack_and_summarise(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory and read by the next stage. These
    intermediate tables are deleted on exit, since the packing stage has materialized its own result by then.
    """
    *filter_stages, (_, pack_stage) = STAGES
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    with scratch_tables(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return pack_stage(spark, docs, sf_dir)
