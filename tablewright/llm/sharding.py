"""Sharded corpus storage with configurable shard sizes and resharding that minimises data movement.

Documents are hash-partitioned by text into a fixed number of blocks. Each shard is a set of whole blocks,
so identical texts land in the same shard. Only oversized blocks are split further, by document id.
Planning uses only block sizes, and the number of blocks does not grow with the corpus.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.sql import aliased_columns, quote, quote_all
from tablewright.llm.columns import unique_column_name
from tablewright.llm.flow import assign_blocks, min_cost_flow
from tablewright.operators.joins import join_group_stats
from tablewright.sources.versioned import VersionedTable
from tablewright.workspace import create_constant_table, materialize, get_parallelism

# Document size in bytes: the UTF-8 text plus a one-byte separator.
ROW_SIZE_EXPR = "coalesce(octet_length(text), 0) + 1L"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ShardSettings:
    """Settings for the initial layout of a corpus.

    Attributes:
        num_blocks: number of hash blocks. Shard sizes match their targets to within about one block.
        max_shards: maximum expected number of shards. Blocks larger than ``1 / max_shards`` of the corpus
            are split.
        file_bytes: approximate maximum bytes of text per file.
    """

    num_blocks: int = 8_192
    max_shards: int = 256
    file_bytes: int = 2**28


class ShardedCorpus:
    """A folder of Parquet files with a versioned layout table that maps files to shards.

    Files are immutable and layouts are committed atomically, so readers see either the old shards or the
    new ones. Files are never deleted; apply your own retention policy to those no longer referenced.

    Null and empty texts both have size 1, and documents are never split, regardless of length. Null ids and
    duplicate rows are stored normally, and rows with the same id and text are co-located. Other columns
    are preserved, and empty input gives empty shards.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._layouts = VersionedTable(spark, f"{self._folder}/layout")

    def create(
        self,
        docs: DataFrame,
        capacities: Sequence[float],
        settings: ShardSettings = ShardSettings(),
    ) -> None:
        """Write the documents to shards whose byte sizes are proportional to ``capacities``."""
        bucket = f"pmod(xxhash64(coalesce(text, '')), {settings.num_blocks})"
        bucket_stats = sorted(
            docs.groupBy(F.expr(bucket))
            .agg(F.expr(f"sum({ROW_SIZE_EXPR})"), F.count("*"))
            .collect()
        )
        total_bytes = sum(size for _, size, _ in bucket_stats)
        splits = {
            bucket_id: min(math.ceil(size * settings.num_blocks / total_bytes), count)
            for bucket_id, size, count in bucket_stats
            if size * max(settings.max_shards, len(capacities)) > total_bytes
        }
        block_sizes = {
            bucket_id * settings.num_blocks
            + split: math.ceil(size / splits.get(bucket_id, 1))
            for bucket_id, size, _ in bucket_stats
            for split in range(splits.get(bucket_id, 1))
        }
        file_bytes = min(
            settings.file_bytes, total_bytes // get_parallelism(self._spark) + 1
        )
        plan = _plan_initial_layout(block_sizes, capacities, file_bytes)

        location_col = unique_column_name(docs, "_place")
        block_col = unique_column_name(docs, "_block")
        num_splits = f"CASE {bucket} WHEN -1 THEN 1 {' '.join(f'WHEN {b} THEN {n}' for b, n in splits.items())} ELSE 1 END"
        keyed_df = docs.selectExpr(
            "*",
            f"{bucket} * {settings.num_blocks} + pmod(hash(doc_id), {num_splits}) AS {block_col}",
        )
        plan_df = create_constant_table(
            self._spark,
            plan,
            f"{block_col} bigint, {location_col} struct<shard: int, first: int, count: int>",
        )
        segment = (
            f"{location_col}.first + int(pmod(xxhash64(doc_id), {location_col}.count))"
        )
        assigned_df = keyed_df.join(F.broadcast(plan_df), block_col).selectExpr(
            *quote_all(docs.columns),
            f"struct({location_col}.shard, {segment} AS segment, {block_col} AS block) AS {location_col}",
        )
        self._layouts.write(
            self._write_files(assigned_df), stored_schema=assigned_df.schema.jsonValue()
        )

    def reshard(
        self, capacities: Sequence[float], costs: np.ndarray | None = None
    ) -> DataFrame:
        """Rebalance blocks at minimum cost so that shard byte sizes are proportional to ``capacities``.

        Only files containing a reassigned block are rewritten. Returns the transfers, with columns
        ``block``, ``old_shard``, ``new_shard`` and ``bytes``.

        Args:
            costs: integer matrix of per-byte transfer costs, with one row per old shard and one column per new
                shard. Defaults to 0 on the diagonal and 1 elsewhere, which minimises the bytes moved.
        """
        layout = self.layout()
        block_stats = layout.groupBy("shard", "block").agg(
            *aliased_columns(segment="min(segment)", bytes="sum(bytes)")
        )
        block_rows = sorted(
            block_stats.select("shard", "segment", "block", "bytes").collect()
        )
        old_shards, _, blocks, sizes = np.array(block_rows, np.int64).reshape(-1, 4).T
        if costs is None:
            costs = 1 - np.eye(
                old_shards.max(initial=0) + 1, len(capacities), dtype=int
            )
        supplies = np.zeros(len(costs), np.int64)
        np.add.at(supplies, old_shards, sizes)
        flow = min_cost_flow(
            supplies, _capacities_to_bytes(capacities, sizes.sum()), np.asarray(costs)
        )
        new_shards = assign_blocks(sizes, old_shards, flow)

        moves = np.column_stack([blocks, old_shards, new_shards, sizes])[
            old_shards != new_shards
        ]
        _log.info(
            "moving %d of %d bytes in %d blocks",
            moves[:, -1].sum(),
            sizes.sum(),
            len(moves),
        )
        schema = "block bigint, old_shard int, new_shard int, bytes bigint"
        transfers = create_constant_table(self._spark, moves.tolist(), schema)
        affected_files = layout.join(F.broadcast(transfers), "block", "semi").select(
            "file"
        )
        rewritten_layout = self._write_files(
            self._moved(self._read_files(affected_files), transfers)
        )
        unchanged_layout = layout.join(affected_files, "file", "anti")
        self._layouts.write(
            unchanged_layout.unionByName(rewritten_layout),
            stored_schema=self._stored_schema().jsonValue(),
        )
        return transfers

    def layout(self) -> DataFrame:
        """Return ``rows`` and ``bytes`` per ``file`` and ``block``, with each file's ``shard`` and ``segment``."""
        return self._layouts.read()

    def read(self) -> DataFrame:
        """Read all documents with their ``shard`` and ``slot``, a contiguous zero-based index within the shard.

        The documents are not shuffled.
        """
        files = (
            self.layout()
            .groupBy("file", "shard", "segment")
            .agg(*aliased_columns(rows="sum(rows)", block="min(block)"))
        )
        stored_df = self._read_files(files)
        *columns, location_col = stored_df.columns
        file_key = unique_column_name(stored_df, "_file")
        offset_col = unique_column_name(stored_df, "_first")
        preceding_rows = (
            "sum(rows) OVER (PARTITION BY shard ORDER BY segment, block) - rows"
        )
        offsets = materialize(
            files.selectExpr(
                f"unhex(md5(file)) AS {file_key}", f"{preceding_rows} AS {offset_col}"
            )
        )
        metadata = stored_df.metadataColumn("_metadata")
        indexed_df = stored_df.withColumns(
            {file_key: F.unhex(F.md5(metadata.file_path)), "slot": metadata.row_index}
        )
        return join_group_stats(indexed_df, offsets, [file_key]).selectExpr(
            *(quote(name) for name in columns if name.lower() not in ("shard", "slot")),
            f"{location_col}.shard AS shard",
            f"{offset_col} + slot AS slot",
        )

    def _stored_schema(self) -> StructType:
        return StructType.fromJson(self._layouts.current().manifest["stored_schema"])

    def _read_files(self, files: DataFrame) -> DataFrame:
        """Read the given layout files. Collecting their paths replaces the directory listing Spark needs to plan a scan."""
        paths = [unquote(row.file) for row in files.select("file").distinct().collect()]
        return self._spark.read.schema(self._stored_schema()).parquet(*paths)

    def _moved(self, stored_df: DataFrame, transfers: DataFrame) -> DataFrame:
        *columns, location_col = stored_df.columns
        move_col = unique_column_name(stored_df, "_move")
        moves = F.broadcast(
            transfers.selectExpr(f"struct(block, new_shard) AS {move_col}")
        )
        shard = F.expr(f"coalesce({move_col}.new_shard, {location_col}.shard)")
        joined_df = stored_df.join(
            moves, F.expr(f"{location_col}.block = {move_col}.block"), "left"
        )
        return joined_df.select(
            *quote_all(columns),
            F.col(location_col).withField("shard", shard).alias(location_col),
        )

    def _write_files(self, assigned_df: DataFrame) -> DataFrame:
        """Write one file per shard and segment, taken from the last column, and return the new layout rows."""
        location_col = assigned_df.columns[-1]
        partition_col = unique_column_name(assigned_df, "part")
        folder = f"{self._folder}/files/{uuid.uuid4().hex}"
        keyed_df = assigned_df.selectExpr(
            "*",
            f"concat({location_col}.shard, '_', {location_col}.segment) AS {partition_col}",
        )
        repartitioned_df = keyed_df.repartitionById(
            get_parallelism(self._spark), F.expr(f"{location_col}.segment")
        )
        sorted_df = repartitioned_df.sortWithinPartitions(
            partition_col, f"{location_col}.block", "doc_id"
        )
        sorted_df.write.partitionBy(partition_col).parquet(folder, compression="zstd")
        written_df = self._spark.read.schema(assigned_df.schema).parquet(folder)
        row_sizes = written_df.select(
            written_df.metadataColumn("_metadata").file_path,
            f"{location_col}.*",
            F.expr(ROW_SIZE_EXPR),
        )
        blocks = row_sizes.toDF("file", "shard", "segment", "block", "size").groupBy(
            "file", "shard", "segment", "block"
        )
        return blocks.agg(*aliased_columns(rows="count(*)", bytes="sum(size)"))


def _capacities_to_bytes(capacities: Sequence[float], total_bytes: int) -> np.ndarray:
    weights = np.array(capacities, float)
    if not len(weights) or weights.min() < 0 or not weights.sum() > 0:
        raise ValueError(
            f"capacities must not be negative, and one must be positive: {list(capacities)}"
        )
    return np.ceil(weights / weights.sum() * total_bytes).astype(np.int64)


def _plan_initial_layout(
    block_sizes: dict[int, int], capacities: Sequence[float], file_bytes: int
) -> list[tuple]:
    """Return ``(block, (shard, first segment, segment count))`` for each block. A segment is one file of a shard."""
    sizes = np.array(list(block_sizes.values()), np.int64)
    flow = _capacities_to_bytes(capacities, sizes.sum())[None]
    shards = assign_blocks(sizes, np.zeros(len(block_sizes), int), flow).tolist()
    plan, byte_offset = [], 0
    for shard, block in sorted(zip(shards, block_sizes)):
        plan.append(
            (
                block,
                (
                    shard,
                    byte_offset // file_bytes,
                    -(-block_sizes[block] // file_bytes),
                ),
            )
        )
        byte_offset += block_sizes[block]
    return plan
