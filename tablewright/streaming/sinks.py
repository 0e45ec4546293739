"""Idempotent streaming sinks: replaying a micro-batch does not change the output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tablewright.operators.moments import merge_moments
from tablewright.session import start_stream
from tablewright.sources.outputs import Outputs
from tablewright.workspace import create_constant_table


def append_rows(
    stream: DataFrame, outputs: Outputs, name: str, interval: str | None = None
) -> DataFrame:
    """Append a stream to a Parquet directory. The file sink's commit log provides exactly-once semantics."""
    _run(
        stream.writeStream.format("parquet").option("path", outputs.path(name)),
        outputs,
        name,
        interval,
    )
    return outputs.spark.read.schema(stream.schema).parquet(outputs.path(name))


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    outputs: Outputs,
    name: str,
    interval: str | None = None,
) -> None:
    """Update the table ``name`` by calling ``write_batch`` with each micro-batch's new or updated rows.

    If no data has ever arrived, it is called once with an empty batch so that the table always exists.
    """
    _run(
        stream.writeStream.outputMode("update").foreachBatch(write_batch),
        outputs,
        name,
        interval,
    )
    if not outputs.has(name):
        write_batch(create_constant_table(outputs.spark, [], stream.schema), -1)


def maintain_running_statistics(
    stream: DataFrame,
    compute_moments: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    build_report: Callable[[DataFrame], DataFrame],
    outputs: Outputs,
    name: str,
    interval: str | None = None,
) -> DataFrame:
    """Merge each micro-batch's moments into the stored moments and write the resulting report to ``name``.

    The last batch ID is stored with the moments, so a replayed batch is not double-counted.
    Unlike a stateful aggregation, per-batch processing lets joins adapt to skewed keys.
    """
    moments_table = outputs.table(f"{name}_moments")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = moments_table.latest()
        if latest_version is None:
            moments_table.write(compute_moments(batch_df), batch_id=batch_id)
        elif latest_version.manifest["batch_id"] < batch_id:
            moments_table.write(
                merge_moments(
                    compute_moments(batch_df), moments_table.read(latest_version), keys
                ),
                batch_id=batch_id,
            )
        outputs.deliver(name, build_report(moments_table.read()))

    for_each_batch(stream, merge_batch, outputs, name, interval)
    return outputs.read(name)


def _run(
    writer: DataStreamWriter, outputs: Outputs, name: str, interval: str | None
) -> None:
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = start_stream(
        outputs.spark,
        triggered_writer.option("checkpointLocation", outputs.path(f"{name}_progress")),
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
