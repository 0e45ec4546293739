"""Lloyd's iterations accelerated by aggregating cells of neighbouring points (Kanungo et al., 2002).

A cell with only one candidate centre is assigned to that centre as a whole. Per-point distances are computed
only for boundary cells, and the resulting assignments are the same as those of a brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.functions.sql import array_of, aliased_columns
from tablewright.operators.clustering.model import ClusterStats
from tablewright.operators.clustering.points import Centres, coordinate_names
from tablewright.shipping import ship_package

POINTS_PER_BLOCK = 2**18
POINTS_PER_CELL = 16

# Relative tolerance that prevents a candidate centre from being pruned by rounding error alone.
_TOLERANCE = 1e-9


@contextmanager
def cell_blocks(
    points: DataFrame, num_points: int, dimensions: int
) -> Iterator[DataFrame]:
    """Pack weighted points into bounded-size blocks of cells, one per row, cached until the context exits."""

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            cells = _split_into_cells(
                np.array([column.to_numpy() for column in batch.columns], float)
            )
            yield pa.record_batch(
                {"num_cells": [cells.shape[1]], "cells": [cells.tobytes()]}
            )

    ship_package(points.sparkSession)
    num_partitions = max(
        points.sparkSession.sparkContext.defaultParallelism,
        num_points // POINTS_PER_BLOCK,
    )
    weighted_df = points.select("_weight", *coordinate_names(dimensions)).coalesce(
        num_partitions
    )
    blocks = weighted_df.mapInArrow(
        pack_blocks, "num_cells bigint, cells binary"
    ).persist()
    try:
        yield blocks
    finally:
        blocks.unpersist()


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate Arrow batches into batches of about ``POINTS_PER_BLOCK`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= POINTS_PER_BLOCK:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def compute_cluster_stats_by_cell(
    blocks: DataFrame, centres_by_model: dict[int, Centres]
) -> dict[int, list[ClusterStats]]:
    """Compute cluster statistics, without checksums, in one pass. Each task emits one row per centre."""
    centre_arrays = [np.array(centres, float) for centres in centres_by_model.values()]
    coordinates = coordinate_names(centre_arrays[0].shape[1])
    sum_columns = ["weight", "inertia", *coordinates]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(sum_columns), sum(map(len, centre_arrays))))
        for batch in batches:
            for num_cells, payload in zip(
                batch["num_cells"].to_pylist(), batch["cells"]
            ):
                cells = _Cells(
                    np.frombuffer(payload.as_py()).reshape(
                        len(coordinates) + 1, num_cells, -1
                    )
                )
                totals += np.hstack(
                    [cells.totals(centres) for centres in centre_arrays]
                )
        yield pa.record_batch(
            [np.arange(totals.shape[1]), *totals], ["centre", *sum_columns]
        )

    partial_sums_df = blocks.mapInArrow(
        aggregate_partition,
        ", ".join(["centre bigint", *(f"{name} double" for name in sum_columns)]),
    )
    aggregations = aliased_columns(
        num_rows="bigint(sum(weight))",
        mean=array_of(f"sum({x}) / sum(weight)" for x in coordinates),
        inertia="sum(inertia)",
    )
    cluster_stats = [ClusterStats()] * sum(map(len, centre_arrays))
    for centre_index, *values in (
        partial_sums_df.filter("weight > 0")
        .groupBy("centre")
        .agg(*aggregations)
        .collect()
    ):
        cluster_stats[centre_index] = ClusterStats(*values)
    stats_iter = iter(cluster_stats)
    return {
        model_id: [next(stats_iter) for _ in centres]
        for model_id, centres in centres_by_model.items()
    }


def _split_into_cells(points: np.ndarray) -> np.ndarray:
    """Split points at the median of the widest axis until each cell has at most ``POINTS_PER_CELL`` points.

    The input has a row of weights followed by one row per coordinate. The result is indexed by row, cell
    and point. Cells are padded to equal size with zero-weight duplicates.
    """
    num_points = points.shape[1]
    depth = ((num_points - 1) // POINTS_PER_CELL).bit_length()
    cells = np.hstack([points, points[:, : -num_points % 2**depth]])[:, None]
    cells[0, 0, num_points:] = 0
    for _ in range(depth):
        cell_indices = np.arange(cells.shape[1])
        cell_size = cells.shape[2]
        split_values = cells[1 + np.ptp(cells[1:], axis=2).argmax(axis=0), cell_indices]
        order = (
            split_values.argpartition(cell_size // 2, axis=1)
            + cell_size * cell_indices[:, None]
        )
        cells = cells.reshape(len(points), -1).take(
            order.reshape(-1, cell_size // 2), axis=1
        )
    return cells


class _Cells:
    """The points of a block, with each cell's weight, mean, inertia about that mean, and radius."""

    def __init__(self, cells: np.ndarray) -> None:
        self.weights, self.axes = cells[0], cells[1:]
        self.sizes = self.weights.sum(axis=1)
        offsets = np.einsum("acp,cp->ac", self.axes - self.axes[:, :, :1], self.weights)
        self.means = self.axes[:, :, 0] + offsets / np.maximum(self.sizes, 1)
        sq_distances = np.square(self.axes - self.means[:, :, None]).sum(axis=0)
        self.inertias = np.einsum("cp,cp->c", sq_distances, self.weights)
        self.radii = np.sqrt(sq_distances.max(axis=1))

    def totals(self, centres: np.ndarray) -> np.ndarray:
        """Return per-cluster sums, with one row each for the weight, the inertia and every weighted coordinate."""
        sq_distances = sum(
            np.square(means - centre_coords[:, None])
            for means, centre_coords in zip(self.means, centres.T)
        )
        min_sq_distances = sq_distances.min(axis=0)
        is_candidate = ~(
            sq_distances
            > np.square(np.sqrt(min_sq_distances) + 2 * self.radii) * (1 + _TOLERANCE)
        )
        is_interior = is_candidate.sum(axis=0) == 1
        cell_labels = np.where(is_interior, is_candidate.argmax(axis=0), len(centres))
        cell_stats = [
            self.sizes,
            self.inertias + self.sizes * min_sq_distances,
            *(self.sizes * self.means),
        ]

        boundary_cells = np.flatnonzero(~is_interior)
        weights = self.weights.take(boundary_cells, axis=0)
        axes = self.axes.take(boundary_cells, axis=1)
        point_labels, point_sq_distances = _nearest(
            axes, centres, is_candidate.take(boundary_cells, axis=1)
        )
        point_stats = [weights, weights * point_sq_distances, *(weights * axes)]
        return _sum_by_cluster(cell_labels, cell_stats, len(centres)) + _sum_by_cluster(
            point_labels, point_stats, len(centres)
        )


def _nearest(
    axes: np.ndarray, centres: np.ndarray, reaches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest candidate centre (lowest index on ties) and the squared distance to it.

    ``reaches`` is a boolean mask of the candidates, indexed by centre and cell.
    """
    labels = np.zeros(axes.shape[1:], np.int64)
    min_sq_distances = np.full(axes.shape[1:], np.inf)
    for centre_index, (centre, cell_indices) in enumerate(
        zip(centres, map(np.flatnonzero, reaches))
    ):
        sq_distances = sum(
            np.square(values.take(cell_indices, axis=0) - centre_coord)
            for values, centre_coord in zip(axes, centre)
        )
        previous_min = min_sq_distances.take(cell_indices, axis=0)
        labels[cell_indices] = np.maximum(
            labels.take(cell_indices, axis=0),
            (sq_distances < previous_min) * centre_index,
        )
        min_sq_distances[cell_indices] = np.minimum(previous_min, sq_distances)
    return labels, min_sq_distances


def _sum_by_cluster(
    labels: np.ndarray, rows: Iterable[np.ndarray], k: int
) -> np.ndarray:
    return np.array([np.bincount(labels.ravel(), row.ravel(), k)[:k] for row in rows])
