"""Per-group k-means that scales to any number of groups and handles skewed group sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.functions.distance import squared_distance
from tablewright.functions.missing import as_double
from tablewright.functions.sql import (
    array_of,
    double,
    aliased_columns,
    quote,
    quote_all,
)
from tablewright.operators.clustering.points import (
    coordinate_names,
    distinct_points,
    coalesce_for_workload,
    with_coordinates,
    with_nearest_centre,
)
from tablewright.operators.clustering.seeding import KMeansSettings, starting_centres
from tablewright.operators.filters import filter_not_null
from tablewright.operators.joins import join_group_stats
from tablewright.operators.scaling import standard_parameters
from tablewright.workspace import pin


def kmeans_per_group(
    df: DataFrame,
    group_column: str,
    features: Sequence[str],
    k: int,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Standardise and cluster each group independently, adding ``cluster`` and the group's ``num_clusters``.

    Rows with a missing group key or feature are dropped. No group is ever collected into a single task:
    its scaling parameters and centres are stored in a DataFrame that is joined to its points.
    """
    valid_df = filter_not_null(df, [group_column, *features])
    dimensions = len(features)
    scaling_params = array_of(standard_parameters(as_double(name)) for name in features)
    scales_df = pin(
        valid_df.groupBy(quote(group_column)).agg(
            *aliased_columns(_scale=scaling_params)
        )
    )
    standardised = [
        f"({as_double(name)} - _scale[{i}][0]) / _scale[{i}][1]"
        for i, name in enumerate(features)
    ]
    with distinct_points(
        valid_df, [group_column, *features], settings.seed
    ) as distinct_df:
        coalesced_df = coalesce_for_workload(
            distinct_df,
            distinct_df.count()
            * k
            * max(settings.num_starts, settings.candidates_per_cluster),
        )
        points = with_coordinates(
            join_group_stats(coalesced_df, scales_df, [group_column]), standardised
        )
        initial_centres_df = pin(
            starting_centres(points, group_column, [k], dimensions, settings),
            like=scales_df,
        )
        models_df = pin(
            scales_df.join(
                _fit_best_centres(
                    points, initial_centres_df, group_column, k, dimensions, settings
                ),
                group_column,
            ),
            like=scales_df,
        )
    assigned_df = _with_nearest_group_centre(
        with_coordinates(
            join_group_stats(valid_df, models_df, [group_column]), standardised
        ),
        k,
        dimensions,
    )
    return assigned_df.selectExpr(
        *quote_all(df.columns), "cluster", "size(centres) AS num_clusters"
    )


def _with_nearest_group_centre(points: DataFrame, k: int, dimensions: int) -> DataFrame:
    """Assign each point to the nearest of its group's ``centres``, of which there may be fewer than ``k``."""
    return with_nearest_centre(
        points,
        [
            [f"get(centres, {j})[{axis}]" for axis in range(dimensions)]
            for j in range(k)
        ],
    )


def _fit_best_centres(
    points: DataFrame,
    initial_centres_df: DataFrame,
    group_column: str,
    k: int,
    dimensions: int,
    settings: KMeansSettings,
) -> DataFrame:
    """Run Lloyd's iterations for all runs of all groups at once and return each group's lowest-inertia ``centres``.

    Runs that have converged or are unlikely to catch up with the best run are excluded from the join with
    the points. Active runs carry their group's lowest inertia so far in ``_least``, which avoids a second
    shuffle to compare them with stopped runs.
    """
    key = quote(group_column)
    initial_metrics = aliased_columns(
        _inertia="double('inf')",
        _least="double('inf')",
        _has_settled="false",
        _has_emptied="false",
    )
    state_df = initial_centres_df.select(
        key, "_start", "centres", *initial_metrics, *aliased_columns(_goes_on="true")
    )
    within_patience = f"_inertia - _least <= {settings.patience} * _gain"
    should_continue = (
        f"_inertia > 0 AND (_has_emptied OR (NOT _has_settled AND {within_patience}))"
    )
    for iteration in range(1, settings.max_iterations + 1):
        assigned_df = _with_nearest_group_centre(
            join_group_stats(points, state_df.filter("_goes_on"), [group_column]),
            k,
            dimensions,
        )
        run_stats_df = (
            _summarise_runs(assigned_df, key, dimensions)
            .selectExpr(
                "*",
                f"least(_least_before, min(_inertia) OVER (PARTITION BY {key})) AS _least",
            )
            .selectExpr(
                "*",
                f"coalesce({should_continue} AND {iteration} < {settings.max_iterations}, false) AS _goes_on",
            )
        )
        updated_df = run_stats_df.selectExpr(
            key,
            "_start",
            "if(_goes_on, _means, centres) AS centres",
            "_inertia",
            "_least",
            f"_step <= {double(settings.tolerance)} AND NOT _has_emptied AS _has_settled",
            "_has_emptied",
            "_goes_on",
        )
        state_df = pin(
            updated_df.unionByName(state_df.filter("NOT _goes_on")), like=state_df
        )
        if state_df.filter("_goes_on").isEmpty():
            break
        if not state_df.filter("_goes_on AND _has_emptied").isEmpty():
            state_df = pin(
                _reseed_empty_clusters(state_df, assigned_df, group_column, dimensions),
                like=state_df,
            )
    # Round the inertia to single precision so that near-ties deterministically resolve to the first run.
    return state_df.groupBy(key).agg(
        *aliased_columns(centres="min_by(centres, (float(_inertia), _start))")
    )


def _summarise_runs(assigned_df: DataFrame, key: str, dimensions: int) -> DataFrame:
    """Compute each run's inertia, non-empty ``centres``, cluster ``_means`` and largest centre shift (``_step``)."""
    means = [f"sum(_weight * {x}) / sum(_weight)" for x in coordinate_names(dimensions)]
    assigned_centre = [f"min(centres[cluster][{axis}])" for axis in range(dimensions)]
    run_keys = [key, "_start", "_has_settled"]
    cluster_stats_df = assigned_df.groupBy(*run_keys, "cluster").agg(
        *aliased_columns(
            _centre=array_of(assigned_centre),
            _mean=array_of(means),
            _step=f"sqrt({squared_distance(assigned_centre, means)})",
            _squares="sum(_weight * squared_distance)",
            _before="max(_inertia)",
            _least_before="max(_least)",
            _wanted="max(size(centres))",
        )
    )
    return (
        cluster_stats_df.repartition(key)
        .groupBy(*run_keys)
        .agg(
            *aliased_columns(
                centres="sort_array(collect_list(_centre))",
                _means="sort_array(collect_list(_mean))",
                _step="max(_step)",
                _inertia="sum(_squares)",
                _gain="max(_before) - sum(_squares)",
                _least_before="max(_least_before)",
                _has_emptied="count(*) < max(_wanted)",
            )
        )
    )


def _reseed_empty_clusters(
    state_df: DataFrame, assigned_df: DataFrame, group_column: str, dimensions: int
) -> DataFrame:
    """Reinitialise each empty cluster at the point farthest from its assigned centre."""
    farthest_point = f"max(struct(squared_distance, {array_of(coordinate_names(dimensions))} AS point)).point"
    farthest_df = assigned_df.groupBy(quote(group_column), "_start").agg(
        *aliased_columns(_farthest=farthest_point, _wanted="max(size(centres))")
    )
    reseeded_centres = (
        "sort_array(concat(centres, array_repeat(_farthest, _wanted - size(centres))))"
    )
    columns = {
        **{name: quote(name) for name in state_df.columns},
        "centres": f"if(_goes_on, {reseeded_centres}, centres)",
    }
    return state_df.join(farthest_df, [group_column, "_start"], "left").select(
        *aliased_columns(**columns)
    )
