"""Apply vectorized functions to a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablewright.shipping import ship_package
from tablewright.workspace import repartition_for_parallelism

# Kernels allocate several temporary per-word arrays, which at this slice size stay in the CPU cache.
TEXT_BYTES_PER_SLICE = 2**20
ROWS_PER_SLICE = 1_024

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply the function with ``mapInArrow``."""

    def process_partition(batches: Batches) -> Batches:
        yield from function(batches)
        # Python workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
    slice_bytes: int = TEXT_BYTES_PER_SLICE,
) -> DataFrame:
    """Apply a function to row slices holding about ``slice_bytes`` of a non-null string or binary column.

    Values are never split, so an oversized value produces a larger slice.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            sizes = pc.binary_length(batch[column]).to_numpy()
            for start, stop in _iter_run_bounds(
                (sizes.cumsum() - sizes) // slice_bytes
            ):
                yield function(batch[start:stop])

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply a function to each group of rows. Keys must be numeric, and the caller must bound group sizes.

    Unlike ``applyInArrow``, this transfers many small groups between the JVM and Python in one batch.
    """

    def process_partition(batches: Batches) -> Batches:
        for groups in _iter_complete_groups(batches, keys):
            yield pa.concat_batches([function(group) for group in groups])

    return map_batches(
        repartition_for_parallelism(df, keys).sortWithinPartitions(*keys),
        process_partition,
        schema,
    )


def map_group_slices(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    function: Callable[[pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but pass the function multiple complete groups per call, each sorted by ``order``."""

    def process_partition(batches: Batches) -> Batches:
        remainder = []
        for batch in batches:
            rows = pa.concat_batches([*remainder, batch])
            keys, start = rows[key].to_numpy(), 0
            for stop in np.unique(np.searchsorted(keys, keys[::ROWS_PER_SLICE]))[
                1:
            ].tolist():
                yield from function(rows[start:stop])
                start = stop
            remainder = [rows[start:]]
        for rows in filter(len, remainder):
            yield from function(rows)

    return map_batches(
        repartition_for_parallelism(df, [key]).sortWithinPartitions(key, *order),
        process_partition,
        schema,
    )


def _unused_placeholder(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at key boundaries into ``(key, run)`` pairs. A group spanning batches yields several."""
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, stop in _iter_run_bounds(*columns):
            yield tuple(column[start] for column in columns), batch[start:stop]


def _iter_complete_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the groups completed by each batch, buffering any group that may continue in the next one."""
    current_key, buffered_runs = None, []
    for batch in batches:
        completed_groups = []
        for key, run in _unused_placeholder([batch], keys):
            if buffered_runs and key != current_key:
                completed_groups.append(pa.concat_batches(buffered_runs))
                buffered_runs = []
            current_key = key
            buffered_runs.append(run)
        if completed_groups:
            yield completed_groups
    if buffered_runs:
        yield [pa.concat_batches(buffered_runs)]


def _iter_run_bounds(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` offsets for each run of consecutive rows that are equal in all columns."""
    if num_rows := len(columns[0]):
        boundaries = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in columns], axis=0)
            )
            + 1
        ).tolist()
        yield from zip([0, *boundaries], [*boundaries, num_rows])
