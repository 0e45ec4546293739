"""Materialize intermediate results so that they are computed once and survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.files import StoragePath
from tablewright.functions.sql import quote_all

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# This many narrow rows take roughly 10 MB, which is small enough to embed in the query plan.
MAX_PINNED_ROWS = 100_000

# A function that writes a DataFrame and returns the materialized copy.
Store = Callable[[DataFrame], DataFrame]

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    with _shared_folder_lock:
        folder = (
            spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or context.getCheckpointDir()
        )
        if folder:
            return folder
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
        return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    Later passes scan only the columns they need instead of recomputing upstream joins. The
    temporary directory is deleted when the application exits.
    """
    folder = new_temp_path(df.sparkSession, "intermediate")
    materialized_df = _materialize_to(folder, df)
    StoragePath(df.sparkSession, folder).remove_at_exit()
    return materialized_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    folder = new_temp_path(spark, "intermediate")
    try:
        yield lambda df: _materialize_to(f"{folder}/{uuid.uuid4().hex}", df)
    finally:
        StoragePath(spark, folder).remove()


@contextmanager
def temporary_copy(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``df`` and delete its files when the context exits."""
    with scratch_tables(df.sparkSession) as materialize_temp:
        yield materialize_temp(df)


def _materialize_to(folder: str, df: DataFrame) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def pin(summary: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Eagerly compute a narrow per-group summary for reuse.

    The result is embedded in the query plan if it has at most ``MAX_PINNED_ROWS`` rows. Otherwise
    it is written to storage, which means computing it a second time. The size check is skipped
    when ``like`` is an earlier summary of the same groups that had to be written to storage.
    """
    if like is not None and like.inputFiles():
        return materialize(summary)
    first_rows = summary.limit(MAX_PINNED_ROWS + 1).toArrow()
    if len(first_rows) > MAX_PINNED_ROWS:
        return materialize(summary)
    return summary.sparkSession.createDataFrame(first_rows, summary.schema)


def create_constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted values, whose exact size is known to the optimizer."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count needed to use the whole cluster at the data size the session is tuned for."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_parallelism(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash-partition a small but compute-intensive DataFrame across the whole cluster.

    The partition count is explicit because adaptive query execution would coalesce small partitions.
    """
    return df.repartition(get_parallelism(df.sparkSession), *quote_all(columns))
