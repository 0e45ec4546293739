"""Exact deduplication as a stateful stream over an append-only Parquet directory, in pure Spark SQL.

Texts are duplicates if they are identical after removing ASCII whitespace. Each duplicate group keeps one
canonical document (the ``keeper``): the one with the most code points, with ties broken by smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.files import StoragePath
from tablewright.functions.sql import is_in, aliased_columns
from tablewright.llm.columns import (
    TEXT_OR_EMPTY,
    WHITESPACE_PATTERN,
    broadcast_if_small,
    unique_column_name,
)
from tablewright.operators.joins import join_group_stats
from tablewright.session import ROCKSDB_STATE_SETTINGS, start_stream
from tablewright.sources.catalog import stream_parquet
from tablewright.workspace import (
    materialize,
    new_temp_path,
    scratch_tables,
    get_parallelism,
)

SHA256 = "unhex(sha2(content, 256))"

_NORMALIZED_CONTENT = (
    f"binary(regexp_replace({TEXT_OR_EMPTY}, {WHITESPACE_PATTERN}, ''))"
)
_LOCATOR_TYPE = "struct<file: bigint, row: bigint>"
_LEDGER_SCHEMA = (
    f"digest binary, doc_id bigint, code_points int, locator {_LOCATOR_TYPE}"
)
_CHECKS_SCHEMA = (
    f"locator {_LOCATOR_TYPE}, keeper_locator {_LOCATOR_TYPE}, other_content binary"
)

# An update stops once all available files are processed, so state stores need not stay loaded between batches.
_STATE_STORE_CONFIG = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

_HITS_PER_SALT = 128
_MAX_LISTED_FILES = 10_000


class DuplicateIndex:
    """An incremental index of the duplicates in a corpus, persisted in a directory across Spark sessions.

    The directory holds three datasets. ``ledger`` has one metadata row per document. ``state`` is a RocksDB
    state store with no TTL that maps each digest to its document count and the id and locator of its canonical
    document; a locator is a file path hash plus a row index. ``checks`` records which digest matches have
    been compared, byte for byte, with the canonical document's text.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids sort last when
    breaking ties. Rows are identified by locator, so exactly one of a set of identical rows is kept. Other
    columns are never read, and an empty corpus produces empty results.

    Args:
        corpus_path: a Parquet file or directory with ``doc_id`` and ``text``. Files may be added, but not modified.
        digest: a hash expression over the normalized bytes, ``content``. Results are exact even with collisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        corpus_path: str,
        folder: str,
        digest: str = SHA256,
        files_per_batch: int = 10_000,
    ) -> None:
        self._spark = spark
        self._corpus = corpus_path
        self._folder = folder.rstrip("/")
        self._digest = digest
        self._files_per_batch = files_per_batch

    def update(self) -> DataFrame:
        """Ingest new files and return the deduplication decision for every document seen so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``. Each
        step commits independently, so an interrupted update is safe to retry.
        """
        self._extend_ledger()
        self._advance_state()
        ledger = self._read("ledger", _LEDGER_SCHEMA)
        entries = join_group_stats(
            ledger,
            materialize(self._state().filter("group_size > 1")),
            ["digest"],
            "left",
        )
        self._check_hits(entries.filter("locator != keeper.locator"))
        return self._part_collisions(entries).selectExpr(
            "doc_id",
            "if(keeper IS NULL, doc_id, keeper.doc_id) AS keep_id",
            "coalesce(group_size, 1L) AS group_size",
            "coalesce(locator = keeper.locator, true) AS kept",
            "digest",
            "locator",
        )

    def survivors(self, decisions: DataFrame) -> DataFrame:
        """Return the corpus with all its columns, excluding the rows that ``decisions`` marks as duplicates."""
        docs = self._spark.read.parquet(self._corpus)
        locator_col = unique_column_name(docs, "_locator")
        duplicates = materialize(
            decisions.filter("NOT kept").selectExpr(f"locator AS {locator_col}")
        )
        return (
            _with_locator(docs, locator_col)
            .join(broadcast_if_small(duplicates), locator_col, "anti")
            .drop(locator_col)
        )

    def _extend_ledger(self) -> None:
        docs_stream = stream_parquet(
            self._spark, self._corpus, self._texts().schema, self._files_per_batch
        )
        entries = (
            _with_locator(docs_stream, "locator")
            .selectExpr(
                "doc_id",
                f"length({TEXT_OR_EMPTY}) AS code_points",
                "locator",
                f"{_NORMALIZED_CONTENT} AS content",
            )
            .selectExpr(
                f"{self._digest} AS digest",
                "bigint(doc_id) AS doc_id",
                "code_points",
                "locator",
            )
        )
        self._run(
            entries.writeStream.format("parquet").option(
                "path", f"{self._folder}/ledger"
            ),
            "ledger_progress",
        )

    def _advance_state(self) -> None:
        entries = stream_parquet(
            self._spark, f"{self._folder}/ledger", _LEDGER_SCHEMA, self._files_per_batch
        )
        self._run(
            _aggregate_duplicate_groups(entries, "digest")
            .writeStream.format("noop")
            .outputMode("update"),
            "state",
        )

    def _run(self, writer: DataStreamWriter, checkpoint: str) -> None:
        configured_writer = writer.trigger(availableNow=True).option(
            "checkpointLocation", f"{self._folder}/{checkpoint}"
        )
        query = start_stream(self._spark, configured_writer, _STATE_STORE_CONFIG)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _state(self) -> DataFrame:
        if not StoragePath(self._spark, f"{self._folder}/state/commits").child_names():
            return _aggregate_duplicate_groups(
                self._read("ledger", _LEDGER_SCHEMA).limit(0), "digest"
            )
        state_df = self._spark.read.format("statestore").load(f"{self._folder}/state")
        return state_df.select("key.*", "value.*").toDF(
            "digest", "keeper", "group_size"
        )

    def _check_hits(self, matches: DataFrame) -> None:
        """Verify digest matches that are new or have a new canonical document. Only their texts are shuffled.

        Large groups are salted to avoid skew, and the canonical text is replicated to each salt bucket.
        """
        num_salts = f"least(ceil(group_size / {_HITS_PER_SALT}), {get_parallelism(self._spark)})"
        pairs = matches.selectExpr(
            "locator",
            "keeper.locator AS keeper_locator",
            f"pmod(hash(locator), {num_salts}) AS salt",
        )
        with scratch_tables(self._spark) as store:
            unchecked = pairs.join(
                self._read("checks", _CHECKS_SCHEMA),
                ["locator", "keeper_locator"],
                "anti",
            )
            locators = unchecked.selectExpr(
                "explode(array(locator, keeper_locator)) AS locator",
                "keeper_locator",
                "salt",
            )
            with_content = self._fetch(store(locators.distinct())).selectExpr(
                "*",
                "first(content) OVER (PARTITION BY keeper_locator, salt ORDER BY locator != keeper_locator "
                "ROWS UNBOUNDED PRECEDING) AS keeper_content",
            )
            checks = with_content.filter("locator != keeper_locator").selectExpr(
                "locator",
                "keeper_locator",
                "nullif(content, keeper_content) AS other_content",
            )
            checks.write.mode("append").parquet(f"{self._folder}/checks")

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Join the normalized ``content`` onto each ``locator``, pruning the scan when few files are referenced."""
        texts = _with_locator(self._texts(), "locator")
        files = (
            locators.select("locator.file")
            .distinct()
            .limit(_MAX_LISTED_FILES + 1)
            .collect()
        )
        if len(files) <= _MAX_LISTED_FILES:
            texts = texts.filter(is_in("locator.file", [row.file for row in files]))
        joined = texts.select("locator", "text").join(
            broadcast_if_small(locators), "locator"
        )
        return joined.selectExpr(*locators.columns, f"{_NORMALIZED_CONTENT} AS content")

    def _part_collisions(self, entries: DataFrame) -> DataFrame:
        """Resolve any hash collisions found by the checks by regrouping on both digest and content."""
        collisions = self._read("checks", _CHECKS_SCHEMA).filter(
            "other_content IS NOT NULL"
        )
        if collisions.isEmpty():
            return entries
        variants = (
            entries.selectExpr("*", "keeper.locator AS keeper_locator")
            .join(collisions, ["locator", "keeper_locator"], "left")
            .selectExpr("*", "coalesce(concat(X'01', other_content), X'') AS variant")
            .drop("keeper", "group_size")
        )
        return join_group_stats(
            variants,
            materialize(_aggregate_duplicate_groups(variants, "digest", "variant")),
            ["digest", "variant"],
        )

    def _texts(self) -> DataFrame:
        schema = self._spark.read.parquet(self._corpus).select("doc_id", "text").schema
        return self._spark.read.schema(schema).parquet(self._corpus)

    def _read(self, name: str, schema: str) -> DataFrame:
        if not StoragePath(self._spark, f"{self._folder}/{name}").exists():
            return self._spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
            )
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return deduplication decisions from a temporary ``DuplicateIndex`` that is deleted on application exit."""
    return _build_temp_index(docs).update()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Remove exact duplicates using a temporary ``DuplicateIndex``, leaving the remaining rows unchanged."""
    index = _build_temp_index(docs)
    return index.survivors(index.update())


def _build_temp_index(docs: DataFrame) -> DuplicateIndex:
    spark = docs.sparkSession
    folder = new_temp_path(spark, "duplicates")
    StoragePath(spark, folder).make_temporary_folder()
    return DuplicateIndex(
        spark,
        _get_parquet_source_path(docs) or _get_parquet_source_path(materialize(docs)),
        folder,
    )


def _get_parquet_source_path(docs: DataFrame) -> str | None:
    """Return the source path if ``docs`` is a plain scan of one Parquet file or directory, which avoids a copy."""
    plan = docs._jdf.queryExecution().analyzed()
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().toString().lower() != "parquet"
    ):
        return None
    root_paths = plan.relation().location().rootPaths()
    path = (
        root_paths.head().toString()
        if root_paths.size() == 1 and docs.inputFiles()
        else None
    )
    return (
        path
        if path and docs.sparkSession.read.parquet(path).dtypes == docs.dtypes
        else None
    )


def _with_locator(source_df: DataFrame, name: str) -> DataFrame:
    metadata = source_df.metadataColumn("_metadata")
    return source_df.withColumn(
        name,
        F.struct(
            F.xxhash64(metadata.file_path).alias("file"),
            metadata.row_index.alias("row"),
        ),
    )


def _aggregate_duplicate_groups(entries: DataFrame, *keys: str) -> DataFrame:
    canonical_expr = "min(struct(-code_points AS shortness, doc_id IS NULL AS lacks_id, doc_id, locator))"
    return entries.groupBy(*keys).agg(
        *aliased_columns(keeper=canonical_expr, group_size="count(*)")
    )
