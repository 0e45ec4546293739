"""Distributed k-means|| initialisation of cluster centres (Bahmani et al., 2012)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.functions.distance import squared_distance
from tablewright.functions.hashing import uniform
from tablewright.functions.sql import array_of, aliased_columns, quote
from tablewright.operators.clustering.cells import coalesce_batches
from tablewright.operators.clustering.points import coordinate_names
from tablewright.operators.clustering.starts import generate_initial_centres
from tablewright.operators.joins import join_group_stats
from tablewright.shipping import ship_package
from tablewright.workspace import (
    create_constant_table,
    pin,
    repartition_for_parallelism,
)

# Up to this many groups, candidates are sent to every task in the closure; above it, they are joined to the points.
MAX_SENT_GROUPS = 1_000

_DISTANCES_PER_CHUNK = 2**15


@dataclass(frozen=True)
class KMeansSettings:
    """Initialisation and convergence settings for k-means.

    Attributes:
        seed: Random seed for all sampling.
        oversampling: Number of candidates sampled per cluster in each k-means|| round.
        seeding_rounds: Number of sampling rounds after the initial sample.
        num_starts: Number of times the candidates are reclustered. Duplicate results count as one start.
        tolerance: A start has converged after an iteration in which no centre moves more than this many
            standard deviations of a feature.
        patience: A start is stopped early if, at its current improvement per iteration, it would need more
            than this many iterations to match the best start.
        max_iterations: Maximum number of iterations per start.
    """

    seed: int = 123
    oversampling: int = 16
    seeding_rounds: int = 2
    num_starts: int = 20
    tolerance: float = 0.002
    patience: int = 30
    max_iterations: int = 300

    @property
    def candidates_per_cluster(self) -> int:
        """Total number of candidates sampled per cluster across all k-means|| rounds."""
        return self.oversampling * (self.seeding_rounds + 1)


def starting_centres(
    points: DataFrame,
    group_col: str,
    k_values: Sequence[int],
    num_dimensions: int,
    settings: KMeansSettings,
) -> DataFrame:
    """Return the sorted initial ``centres`` for each group, ``_k`` and ``_start``.

    Each round samples candidates from all points, in proportion to their weight times their squared
    distance to the nearest existing candidate. Each candidate is then replaced by the weighted mean and
    total weight of the points nearest to it. Only this final, small table is reclustered within a task.
    """
    key = quote(group_col)
    coordinate_cols = coordinate_names(num_dimensions)
    sample_size = settings.oversampling * max(k_values)
    candidates = pin(_draw(points, key, "_weight", sample_size, 0, coordinate_cols))
    for round_index in range(1, settings.seeding_rounds + 1):
        distances_df = _with_nearest_candidate(
            points, candidates, group_col, coordinate_cols
        )
        sampled_df = _draw(
            distances_df,
            key,
            "_weight * double(_distance)",
            sample_size,
            round_index,
            coordinate_cols,
            candidates,
        )
        candidates = pin(sampled_df, like=candidates)

    assigned_df = _with_nearest_candidate(
        points, candidates, group_col, coordinate_cols
    )
    mean_exprs = {
        x: f"_candidate[{axis}] + sum(_weight * ({x} - _candidate[{axis}])) / sum(_weight)"
        for axis, x in enumerate(coordinate_cols)
    }
    weighted_df = assigned_df.groupBy(key, "_candidate").agg(
        *aliased_columns(**mean_exprs, _weight="sum(_weight)")
    )
    per_k_df = weighted_df.selectExpr(
        "*", f"explode({array_of(map(str, k_values))}) AS _k"
    )
    return _recluster_candidates(per_k_df, group_col, coordinate_cols, settings)


def _with_nearest_candidate(
    points: DataFrame,
    candidates: DataFrame,
    group_col: str,
    coordinate_cols: Sequence[str],
) -> DataFrame:
    """Add the nearest ``_candidate`` in each point's group and the squared ``_distance`` to it.

    Ties go to the first candidate. Distances are compared in single precision so that rounding error
    in the feature scaling does not break ties.
    """
    spark = points.sparkSession
    candidate_rows = candidates.take(MAX_SENT_GROUPS + 1)
    if len(candidate_rows) > MAX_SENT_GROUPS:
        nearest_expr = (
            "_candidates[int(array_position(_distances, array_min(_distances))) - 1]"
        )
        distances_df = _with_distances(points, candidates, group_col, coordinate_cols)
        return distances_df.select(
            "*",
            *aliased_columns(
                _candidate=nearest_expr, _distance="array_min(_distances)"
            ),
        )
    candidate_sets = [np.array(row["_candidates"]) for row in candidate_rows]

    def assign_nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            points_t = np.array([batch[name].to_numpy() for name in coordinate_cols])
            set_ids = batch["_set"].to_numpy()
            nearest = np.empty(points_t.T.shape)
            distances = np.empty(len(batch), np.float32)
            order = set_ids.argsort()
            for indices in np.split(order, np.flatnonzero(np.diff(set_ids[order])) + 1):
                nearest[indices], distances[indices] = _nearest_candidates(
                    points_t[:, indices], candidate_sets[set_ids[indices[0]]]
                )
            nearest_array = pa.ListArray.from_arrays(
                np.arange(0, nearest.size + 1, len(points_t), np.int32), nearest.ravel()
            )
            yield batch.append_column("_candidate", nearest_array).append_column(
                "_distance", pa.array(distances)
            )

    ship_package(spark)
    key_field = (
        f"{quote(group_col)} {candidates.schema[group_col].dataType.simpleString()}"
    )
    set_ids_df = create_constant_table(
        spark,
        [(row[group_col], set_id) for set_id, row in enumerate(candidate_rows)],
        f"{key_field}, _set int",
    )
    passthrough_types = {
        "_set": "int",
        "_weight": "bigint",
        "_fingerprint": "bigint",
        **dict.fromkeys(coordinate_cols, "double"),
    }
    fields = [
        key_field,
        *map(" ".join, passthrough_types.items()),
        "_candidate array<double>",
        "_distance float",
    ]
    return (
        join_group_stats(points, set_ids_df, [group_col])
        .select(quote(group_col), *passthrough_types)
        .mapInArrow(assign_nearest, ", ".join(fields))
    )


def _nearest_candidates(
    points_t: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nearest = np.empty(points_t.shape[1], np.int64)
    chunk_size = max(_DISTANCES_PER_CHUNK // len(candidates), 1)
    candidates_t = np.ascontiguousarray(candidates.T)
    for start in range(0, len(nearest), chunk_size):
        distances = sum(
            np.square(x[start : start + chunk_size, None] - c)
            for x, c in zip(points_t, candidates_t)
        )
        nearest[start : start + chunk_size] = distances.astype(np.float32).argmin(
            axis=1
        )
    return candidates[nearest], np.square(points_t - candidates_t[:, nearest]).sum(
        axis=0
    )


def _with_distances(
    points: DataFrame,
    candidates: DataFrame,
    group_col: str,
    coordinate_cols: Sequence[str],
) -> DataFrame:
    distance_expr = squared_distance(
        coordinate_cols, [f"_each[{axis}]" for axis in range(len(coordinate_cols))]
    )
    # Wrapping in explode() stops the optimizer from inlining and recomputing the distances at every use.
    distances_expr = f"explode(array(transform(_candidates, _each -> float({distance_expr})))) AS _distances"
    return join_group_stats(points, candidates, [group_col]).selectExpr(
        "*", distances_expr
    )


def _draw(
    points: DataFrame,
    key: str,
    weight_expr: str,
    sample_size: int,
    round_index: int,
    coordinate_cols: Sequence[str],
    previous_candidates: DataFrame | None = None,
) -> DataFrame:
    """Add up to ``sample_size`` points to each group's ``_candidates`` by weighted sampling without replacement."""
    sort_key = f"-ln({uniform('_fingerprint', str(round_index))}) / _odds"
    weighted_df = points.selectExpr(
        key,
        f"{array_of(coordinate_cols)} AS _point",
        f"{weight_expr} AS _odds",
        "_fingerprint",
    )
    ranked_df = weighted_df.filter("_odds > 0").selectExpr(
        key,
        "array(_point) AS _candidates",
        f"row_number() OVER (PARTITION BY {key} ORDER BY {sort_key}) AS _place",
    )
    sampled_df = ranked_df.filter(f"_place <= {sample_size}").drop("_place")
    combined_df = (
        sampled_df
        if previous_candidates is None
        else sampled_df.union(previous_candidates)
    )
    return combined_df.groupBy(key).agg(
        *aliased_columns(_candidates="sort_array(flatten(collect_list(_candidates)))")
    )


def _recluster_candidates(
    candidates: DataFrame,
    group_col: str,
    coordinate_cols: Sequence[str],
    settings: KMeansSettings,
) -> DataFrame:
    def recluster_group(table: pa.Table) -> pa.Table:
        sorted_table = table.take(
            np.lexsort(np.array(table["_candidate"].to_pylist()).T)
        )
        points = np.column_stack(
            [sorted_table[name].to_numpy() for name in coordinate_cols]
        )
        k = sorted_table["_k"][0].as_py()
        starts = generate_initial_centres(
            points,
            sorted_table["_weight"].to_numpy(),
            k,
            settings.num_starts,
            settings.seed,
        )
        group_keys = sorted_table.select([group_col, "_k"]).take([0] * len(starts))
        return group_keys.append_column(
            "_start", pa.array(range(len(starts)))
        ).append_column("centres", pa.array(starts))

    ship_package(candidates.sparkSession)
    key_type = candidates.schema[group_col].dataType.simpleString()
    schema = f"{quote(group_col)} {key_type}, _k int, _start bigint, centres array<array<double>>"
    return (
        repartition_for_parallelism(candidates, [group_col, "_k"])
        .groupBy(quote(group_col), "_k")
        .applyInArrow(recluster_group, schema)
    )
