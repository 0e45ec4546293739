"""SparkSession setup for the CLI and tests, and per-query configuration overrides."""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Model fitting runs many small queries with similar plans, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Streaming state may hold a row for every key in a table, so use RocksDB to keep it off the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_stream_start_lock = threading.Lock()


def build_session(
    name: str = "tablewright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``.

    The library works in any session; none of its results depend on these settings.
    """
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: Mapping[str, str] = ROCKSDB_STATE_SETTINGS,
) -> StreamingQuery:
    """Start a streaming query with config overrides. It copies them on start, so the session config is then restored."""
    with _stream_start_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            return writer.start()
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
