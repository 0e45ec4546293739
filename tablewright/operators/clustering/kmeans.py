"""K-means fitting over an entire DataFrame."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tablewright.concurrency import run_concurrently
from tablewright.functions.sql import sum_of, array_of, aliased_columns
from tablewright.operators.clustering.cells import (
    cell_blocks,
    compute_cluster_stats_by_cell,
)
from tablewright.operators.clustering.model import (
    ClusteringResult,
    KMeansModel,
    ClusterStats,
)
from tablewright.operators.clustering.points import (
    Centres,
    coordinate_names,
    distinct_points,
    coalesce_for_workload,
    with_nearest_in_each,
)
from tablewright.operators.clustering.seeding import KMeansSettings, starting_centres
from tablewright.operators.filters import filter_not_null
from tablewright.operators.scaling import Scaler


@dataclass
class _KMeansRun:
    """State of one k-means run. Once it has stopped, ``members`` holds the exact statistics for its ``centres``."""

    k: int
    centres: Centres
    members: list[ClusterStats] = field(default_factory=list)
    inertia: float = math.inf
    gain: float = math.inf
    num_iterations: int = 0
    has_settled: bool = False


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    scaler: Scaler | None = None,
    settings: KMeansSettings = KMeansSettings(),
) -> ClusteringResult:
    """Fit k-means on the rows with no missing features, scaling them first if a scaler is given.

    Clusters are numbered in the sort order of their centres. Fewer than ``k`` clusters are returned
    only if there are fewer than ``k`` distinct points.
    """
    return fit_kmeans_for_each_k(df, features, [k], scaler, settings)[k]


def fit_kmeans_for_each_k(
    df: DataFrame,
    features: Sequence[str],
    k_values: Iterable[int],
    scaler: Scaler | None = None,
    settings: KMeansSettings = KMeansSettings(),
) -> dict[int, ClusteringResult]:
    """Like ``fit_kmeans``, but for several values of ``k`` that share each pass over the points."""
    k_values = sorted(set(k_values))
    if not k_values or k_values[0] < 1:
        raise ValueError(f"k must be at least 1, not {k_values}")
    unfitted_model = KMeansModel(
        list(features), scaler or Scaler.identity(features), []
    )
    coordinates = coordinate_names(len(features))
    variance_df = unfitted_model.as_points(filter_not_null(df, features)).selectExpr(
        sum_of([f"var_pop({x})" for x in coordinates])
    )
    with distinct_points(df, features, settings.seed) as distinct_df:
        num_points, (variance,) = run_concurrently(
            df.sparkSession, distinct_df.count, variance_df.first
        )
        if variance is None:
            return {k: ClusteringResult(unfitted_model, []) for k in k_values}
        points = unfitted_model.as_points(distinct_df)
        # ``_owner`` is constant within a fit, so using it as the group key puts all points in one group.
        coalesced_df = coalesce_for_workload(
            points, num_points * settings.candidates_per_cluster * k_values[-1]
        )
        initial_centres = sorted(
            starting_centres(
                coalesced_df, "_owner", k_values, len(features), settings
            ).collect()
        )
        runs = [_KMeansRun(k, centres) for _, k, _, centres in initial_centres]
        tolerance = settings.tolerance * math.sqrt(variance / len(features))
        with cell_blocks(coalesced_df, num_points, len(features)) as blocks:
            _run_lloyd_iterations(
                coalesced_df,
                blocks,
                num_points,
                runs,
                replace(settings, tolerance=tolerance),
            )
    best_runs = {
        k: _select_best_run([run for run in runs if run.k == k]) for k in k_values
    }
    return {
        k: ClusteringResult(
            replace(unfitted_model, centres=best_run.centres),
            best_run.members,
            best_run.num_iterations,
        )
        for k, best_run in best_runs.items()
    }


def fit_from_centres(
    df: DataFrame, start: KMeansModel, max_iterations: int = 300
) -> ClusteringResult:
    """Run Lloyd's iterations from the given centres until the assignments stop changing.

    The fit is deterministic and preserves cluster indices. An empty cluster keeps its centre.
    """
    if not start.centres:
        return ClusteringResult(start, [])
    k, centres, previous_signature = len(start.centres), start.centres, None
    with distinct_points(df, start.features) as distinct_df:
        points = coalesce_for_workload(
            start.as_points(distinct_df), distinct_df.count() * k
        )
        for iteration in range(1, max_iterations + 1):
            cluster_stats = _compute_cluster_stats(points, {k: centres})[k]
            assignment_signature = [
                (cluster.num_rows, cluster.checksum) for cluster in cluster_stats
            ]
            if (
                assignment_signature == previous_signature
                or iteration == max_iterations
            ):
                break
            centres, previous_signature = (
                _moved(centres, cluster_stats),
                assignment_signature,
            )
    final_centres = _moved(centres, cluster_stats)
    # Moving a centre to its cluster mean reduces the inertia by the row count times the squared shift.
    final_stats = [
        replace(
            cluster,
            inertia=max(
                cluster.inertia
                - cluster.num_rows * math.dist(old_centre, new_centre) ** 2,
                0.0,
            ),
        )
        for cluster, old_centre, new_centre in zip(
            cluster_stats, centres, final_centres
        )
    ]
    return ClusteringResult(
        replace(start, centres=final_centres), final_stats, iteration
    )


def evaluate(df: DataFrame, model: KMeansModel) -> ClusteringResult:
    """Compute a model's cluster statistics on ``df`` in a single scan, without refitting."""
    if not model.centres:
        return ClusteringResult(model, [])
    weighted_df = filter_not_null(df, model.features).selectExpr(
        "*", "1L AS _weight", "0L AS _fingerprint"
    )
    k = len(model.centres)
    return ClusteringResult(
        model,
        _compute_cluster_stats(model.as_points(weighted_df), {k: model.centres})[k],
    )


def _run_lloyd_iterations(
    points: DataFrame,
    blocks: DataFrame,
    num_points: int,
    runs: Sequence[_KMeansRun],
    settings: KMeansSettings,
) -> None:
    """Update all runs in place, one shared pass per iteration, until each converges or is unlikely to catch up."""
    active_runs = dict(enumerate(runs))
    while active_runs:
        coalesced_blocks = coalesce_for_workload(
            blocks, num_points * sum(run.k for run in active_runs.values())
        )
        for run_id, cluster_stats in compute_cluster_stats_by_cell(
            coalesced_blocks, {i: run.centres for i, run in active_runs.items()}
        ).items():
            run, inertia = active_runs[run_id], sum(
                cluster.inertia for cluster in cluster_stats
            )
            run.members, run.gain, run.inertia = (
                cluster_stats,
                run.inertia - inertia,
                inertia,
            )
            run.num_iterations += 1
        active_runs = {
            run_id: run
            for run_id, run in active_runs.items()
            if _goes_on(run, runs, settings)
        }
        farthest_points = _find_farthest_points(
            points,
            {i: run.centres for i, run in active_runs.items() if _has_emptied(run)},
        )
        for run_id, run in active_runs.items():
            new_centres = _moved(run.centres, run.members)
            if run_id in farthest_points:
                new_centres[[cluster.num_rows for cluster in run.members].index(0)] = (
                    farthest_points[run_id]
                )
            run.has_settled = (
                max(map(math.dist, run.centres, new_centres)) <= settings.tolerance
            )
            run.centres = sorted(new_centres)


def _has_emptied(start: _KMeansRun) -> bool:
    return not all(cluster.num_rows for cluster in start.members)


def _goes_on(
    start: _KMeansRun, runs: Sequence[_KMeansRun], settings: KMeansSettings
) -> bool:
    if start.inertia == 0 or start.num_iterations == settings.max_iterations:
        return False
    inertia_gap = start.inertia - min(run.inertia for run in runs if run.k == start.k)
    return _has_emptied(start) or (
        not start.has_settled and inertia_gap <= settings.patience * start.gain
    )


def _select_best_run(runs: Sequence[_KMeansRun]) -> _KMeansRun:
    """Return the first run within floating-point tolerance of the lowest inertia, so the choice is reproducible."""
    min_inertia = min(run.inertia for run in runs)
    return next(run for run in runs if run.inertia <= min_inertia * (1 + 1e-9))


def _find_farthest_points(
    points: DataFrame, centres_by_model: dict[int, Centres]
) -> dict[int, list[float]]:
    """For each model, find the point farthest from its nearest centre, used to reseed an empty cluster."""
    if not centres_by_model:
        return {}
    farthest_point = f"max(struct(squared_distance, {array_of(_infer_coordinate_names(centres_by_model))} AS point)).point"
    return dict(
        with_nearest_in_each(points, centres_by_model)
        .groupBy("_model")
        .agg(*aliased_columns(point=farthest_point))
        .collect()
    )


def _compute_cluster_stats(
    points: DataFrame, centres_by_model: dict[int, Centres]
) -> dict[int, list[ClusterStats]]:
    """Compute cluster statistics in one pass over the points. Each task emits one row per centre."""
    grouped = with_nearest_in_each(points, centres_by_model).groupBy(
        "_model", "cluster"
    )
    aggregations = aliased_columns(
        num_rows="sum(_weight)",
        mean=array_of(
            f"sum(_weight * {x}) / sum(_weight)"
            for x in _infer_coordinate_names(centres_by_model)
        ),
        inertia="sum(_weight * squared_distance)",
        checksum="bit_xor(_fingerprint)",
    )
    stats_by_cluster = {
        (model_id, cluster): ClusterStats(*values)
        for model_id, cluster, *values in grouped.agg(*aggregations).collect()
    }
    return {
        model_id: [
            stats_by_cluster.get((model_id, cluster), ClusterStats())
            for cluster in range(len(centres))
        ]
        for model_id, centres in centres_by_model.items()
    }


def _infer_coordinate_names(centres_by_model: dict[int, Centres]) -> list[str]:
    return coordinate_names(len(next(iter(centres_by_model.values()))[0]))


def _moved(centres: Centres, cluster_stats: Sequence[ClusterStats]) -> Centres:
    return [cluster.mean or centre for centre, cluster in zip(centres, cluster_stats)]
