"""Tests for k-means on synthetic datasets with known solutions."""

import math

import numpy as np
import pandas as pd
import pytest

from tablewright import workspace
from tablewright.functions.sql import literal
from tablewright.operators import joins
from tablewright.operators.clustering import cells, grouped, kmeans, reports, seeding
from tablewright.operators.clustering.grouped import kmeans_per_group
from tablewright.operators.clustering.kmeans import (
    fit_kmeans_for_each_k,
    fit_from_centres,
    fit_kmeans,
)
from tablewright.operators.clustering.model import KMeansModel
from tablewright.operators.clustering.seeding import KMeansSettings
from tablewright.operators.scaling import fit_standard
from tests.helpers import (
    assert_near_optimal_centres,
    assert_near_optimal_labels,
    run_lloyd_kmeans,
    rows,
    standardise_columns,
)

FEATURE_COLUMNS = ["x", "y"]
POINTS_SCHEMA = "x double, y double"
LOW_OVERSAMPLING_SETTINGS = KMeansSettings(oversampling=2)


def make_blobs(*centres_and_sizes: tuple[float, float, int]) -> pd.DataFrame:
    rng = np.random.default_rng(5)
    blobs = [rng.normal((x, y), 1, (size, 2)) for x, y, size in centres_and_sizes]
    return pd.DataFrame(np.vstack(blobs), columns=FEATURE_COLUMNS)


def test_fit_matches_hand_computed_example(table):
    fitted = fit_kmeans(
        table(
            POINTS_SCHEMA, (0, 0), (0, 2), (10, 0), (10, 2), (None, 1), (1, math.nan)
        ),
        FEATURE_COLUMNS,
        2,
    )
    assert (fitted.model.centres, fitted.inertia, fitted.num_rows) == (
        [[0, 1], [10, 1]],
        4,
        4,
    )


def test_duplicate_points_are_weighted_by_count(table):
    assert fit_kmeans(
        table(POINTS_SCHEMA, (0, 0), (0, 0), (0, 0), (4, 8)), FEATURE_COLUMNS, 1
    ).model.centres == [[1, 2]]


@pytest.mark.parametrize("distinct", [1, 2])
def test_fewer_distinct_points_than_k_yields_one_cluster_per_point(table, distinct):
    points = table(POINTS_SCHEMA, *[(0.1 * n, 0.7) for n in range(distinct)] * 3)
    for fitted in fit_kmeans_for_each_k(
        points, FEATURE_COLUMNS, [2, 5], fit_standard(points, FEATURE_COLUMNS)
    ).values():
        assert [cluster.num_rows for cluster in fitted.members] == [3] * distinct
        assert (fitted.inertia, fitted.num_iterations) == (0, 1)


def test_seeding_finds_small_distant_cluster(spark):
    points = make_blobs((0, 0, 5000), (6, 0, 5000), (3000, 3000, 3))
    fitted = fit_kmeans(
        spark.createDataFrame(points),
        FEATURE_COLUMNS,
        3,
        settings=LOW_OVERSAMPLING_SETTINGS,
    )
    assert (
        fitted.members[2].num_rows == 3 and abs(fitted.members[0].num_rows - 5000) < 50
    )


def test_lloyd_iterations_compensate_for_low_oversampling(spark):
    points = make_blobs((0, 0, 3000), (3, 0, 2000), (0, 3, 1000))
    fitted = fit_kmeans(
        spark.createDataFrame(points),
        FEATURE_COLUMNS,
        3,
        settings=LOW_OVERSAMPLING_SETTINGS,
    )
    assert fitted.num_iterations > 1
    assert_near_optimal_centres(
        points, fitted.model.centres, margin=0.0001, drift=0.004
    )


def test_fit_is_independent_of_partitioning_and_unpersists_cached_data(spark):
    points = spark.createDataFrame(make_blobs((0, 0, 2000), (2, 1, 2000)))
    first, second = (
        fit_kmeans(
            df,
            FEATURE_COLUMNS,
            5,
            fit_standard(df, FEATURE_COLUMNS),
            LOW_OVERSAMPLING_SETTINGS,
        )
        for df in (points, points.repartition(13))
    )
    np.testing.assert_allclose(first.model.centres, second.model.centres, rtol=1e-9)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_find_elbow_returns_true_number_of_clusters(spark):
    points = spark.createDataFrame(
        make_blobs((0, 0, 200), (20, 0, 200), (0, 20, 200), (20, 20, 200))
    )
    assert (
        reports.find_elbow(
            {
                k: fit.inertia
                for k, fit in fit_kmeans_for_each_k(
                    points, FEATURE_COLUMNS, reports.ELBOW_KS
                ).items()
            }
        )
        == 4
    )


def test_predict_breaks_ties_by_lowest_index_and_propagates_nulls(table, outputs):
    outputs.save_model("model", KMeansModel.unscaled(FEATURE_COLUMNS, [[2, 0], [0, 0]]))
    predicted = outputs.load_model("model", KMeansModel).predict(
        table(POINTS_SCHEMA, (1, 0), (0, 0), (None, 0))
    )
    assert rows(predicted) == [(1, 0, 0, 1), (0, 0, 1, 0), (None, 0, None, None)]


def test_predict_overwrites_existing_prediction_columns(table):
    predicted = KMeansModel.unscaled(FEATURE_COLUMNS, [[0, 0]]).predict(
        table(POINTS_SCHEMA, (3, 4))
    )
    assert rows(
        KMeansModel.unscaled(FEATURE_COLUMNS, [[0, 0], [3, 3]]).predict(predicted)
    ) == [(3, 4, 1, 1)]


def test_fit_from_centres_keeps_centre_of_empty_cluster(table):
    fitted = fit_from_centres(
        table(POINTS_SCHEMA, (0, 0), (2, 0)),
        KMeansModel.unscaled(FEATURE_COLUMNS, [[0, 0], [50, 50]]),
    )
    assert (fitted.model.centres, fitted.num_iterations) == ([[1, 0], [50, 50]], 2)
    assert [(cluster.num_rows, cluster.inertia) for cluster in fitted.members] == [
        (2, 2),
        (0, 0),
    ]


def test_inertia_uses_final_centres_when_max_iterations_is_reached(spark):
    points = make_blobs((0, 0, 300), (2, 1, 300))
    initial_centres = points.to_numpy()[:3]
    fitted = fit_from_centres(
        spark.createDataFrame(points),
        KMeansModel.unscaled(FEATURE_COLUMNS, initial_centres.tolist()),
        max_iterations=2,
    )
    centres, labels, _ = run_lloyd_kmeans(
        points.to_numpy(), initial_centres, max_iterations=2
    )
    np.testing.assert_allclose(fitted.model.centres, centres)
    assert fitted.inertia == pytest.approx(
        ((points.to_numpy() - centres[labels]) ** 2).sum()
    )


@pytest.mark.parametrize("too_many_groups", [False, True])
def test_kmeans_per_group_handles_skewed_group_sizes(
    spark, monkeypatch, without_broadcasts, too_many_groups
):
    if too_many_groups:
        monkeypatch.setattr(workspace, "MAX_PINNED_ROWS", 1)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    groups = {
        "huge": make_blobs((0, 0, 3000), (4, 0, 2000), (0, 4, 1000)),
        "other units": 1000 * make_blobs((0, 0, 20), (9, 0, 20), (0, 9, 20)),
        "two points": pd.DataFrame(
            [(1.0, 5.0), (1.0, 5.0), (2.0, 5.0)], columns=FEATURE_COLUMNS
        ),
        "one point": pd.DataFrame(
            [(1.0, 1.0), (math.nan, 1.0)], columns=FEATURE_COLUMNS
        ),
    }
    points = pd.concat(group_pdf.assign(g=name) for name, group_pdf in groups.items())
    result = kmeans_per_group(
        spark.createDataFrame(points),
        "g",
        FEATURE_COLUMNS,
        3,
        LOW_OVERSAMPLING_SETTINGS,
    ).toPandas()
    assert len(result) == len(points) - 1
    for _, group_pdf in result.groupby("g"):
        assert set(group_pdf.num_clusters) == {group_pdf.cluster.nunique()}
        assert_near_optimal_labels(
            standardise_columns(group_pdf[FEATURE_COLUMNS]), group_pdf.cluster, 3
        )


@pytest.fixture
def seeded_with(spark, monkeypatch):
    """Return a function that stubs seeding with fixed initial centres, one list of x coordinates per start."""

    def patch_seeding(*starts: list[float]) -> None:
        def fake_starting_centres(points, group, ks, *_):
            centres_sql = literal(
                [[[float(x), 0.0] for x in start] for start in starts]
            )
            groups = points.select(group).distinct()
            return groups.selectExpr(
                "*", f"{ks[0]}", f"posexplode({centres_sql}) AS (_start, centres)"
            )

        monkeypatch.setattr(kmeans, "starting_centres", fake_starting_centres)
        monkeypatch.setattr(grouped, "starting_centres", fake_starting_centres)

    return patch_seeding


def test_empty_cluster_is_reseeded_at_farthest_point(table, seeded_with):
    points = table(f"g int, {POINTS_SCHEMA}", *[(1, x, 0) for x in (-1, 0, 10, 11)])
    seeded_with([-1, 5, 11])
    fitted = fit_kmeans(points, FEATURE_COLUMNS, 3)
    assert (sorted(cluster.num_rows for cluster in fitted.members), fitted.inertia) == (
        [1, 1, 2],
        0.5,
    )
    assert set(
        rows(
            kmeans_per_group(points, "g", FEATURE_COLUMNS, 3).select(
                "cluster", "num_clusters"
            )
        )
    ) == {(0, 3), (1, 3), (2, 3)}


def test_best_initialisation_is_selected_by_final_not_initial_inertia(
    table, seeded_with
):
    points = table(
        f"g int, {POINTS_SCHEMA}",
        *[(1, x, 0) for x in (-1.3, -1.1, -0.1, 0.1, 1.1, 1.3)],
    )
    seeded_with([-1.3, -1.1, 0.6], [-2.1, 0, 2.1])
    np.testing.assert_allclose(
        fit_kmeans(points, FEATURE_COLUMNS, 3).model.centres,
        [[-1.2, 0], [0, 0], [1.2, 0]],
    )
    assert [
        row.cluster
        for row in kmeans_per_group(points, "g", FEATURE_COLUMNS, 3)
        .orderBy("x")
        .collect()
    ] == [0, 0, 1, 1, 2, 2]


@pytest.mark.parametrize(
    "dimensions, count", [(1, 17), (2, 1), (2, 20_001), (3, 5_000)]
)
def test_cells_assign_nearest_centre_and_break_ties_by_lowest_index(dimensions, count):
    rng = np.random.default_rng(count)
    points = rng.integers(60, size=(count, dimensions))
    weights = rng.integers(1, 9, count)
    centres = 2.0 * rng.integers(30, size=(6, dimensions))[[0, 1, 2, 1, 3, 4, 5]]
    sq_dists = np.square(points[:, None] - centres).sum(axis=2)
    expected = [
        np.bincount(sq_dists.argmin(axis=1), weights * term, 7)
        for term in (1, sq_dists.min(axis=1), *points.T)
    ]
    cell_index = cells._Cells(
        cells._split_into_cells(np.vstack([weights, points.T]).astype(float))
    )
    np.testing.assert_allclose(cell_index.totals(centres), expected, rtol=1e-12)


def test_cells_compute_point_distances_only_near_cluster_boundaries(monkeypatch):
    batch_sizes, nearest = [], cells._nearest
    monkeypatch.setattr(
        cells,
        "_nearest",
        lambda axes, *args: batch_sizes.append(axes[0].size) or nearest(axes, *args),
    )
    points = np.vstack([np.ones(100_000), make_blobs((0, 0, 100_000)).to_numpy().T])
    totals = cells._Cells(cells._split_into_cells(points)).totals(
        np.array([[-1.0, 0], [1, 0], [0, 1]])
    )
    assert totals[0].sum() == 100_000 and sum(batch_sizes) < 15_000


def test_broadcast_and_joined_candidates_produce_same_centres(spark, monkeypatch):
    points = spark.createDataFrame(make_blobs((0, 0, 500), (2, 1, 500)).round(1))
    broadcast_fit = fit_kmeans(
        points, FEATURE_COLUMNS, 3, settings=LOW_OVERSAMPLING_SETTINGS
    )
    monkeypatch.setattr(seeding, "MAX_SENT_GROUPS", 0)
    join_fit = fit_kmeans(
        points, FEATURE_COLUMNS, 3, settings=LOW_OVERSAMPLING_SETTINGS
    )
    np.testing.assert_allclose(
        broadcast_fit.model.centres, join_fit.model.centres, rtol=1e-9
    )
