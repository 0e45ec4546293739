"""Tests for clustering jobs with no unique solution, checked against a reference k-means."""

import numpy as np
import pandas as pd
import pytest

from tablewright.operators.clustering.kmeans import fit_kmeans_for_each_k
from tablewright.operators.clustering.seeding import KMeansSettings
from tablewright.plans import flowers, points
from tablewright.plans.customers import prepare as customers
from tablewright.plans.customers import segments
from tablewright.plans.properties import explore
from tablewright.plans.roll import regions
from tablewright.sources.catalog import CUSTOMERS, FLOWERS, PROPERTIES
from tests.helpers import (
    assert_near_optimal_centres,
    assert_near_optimal_labels,
    assert_same_rows,
    best_inertia,
    inertia_of_labels,
    run_lloyd_kmeans,
    read_pandas,
    squared_distances,
    standardise_columns,
)


@pytest.fixture(params=["small_data", "medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def usable_points(spark, data_dir):
    return (
        points.read_points_csv(spark, data_dir)
        .filter("status = 'ok'")
        .toPandas()
        .set_index("line_no")[["x", "y"]]
    )


def assert_valid_elbow_curve(curve: pd.DataFrame, scaled: pd.DataFrame) -> None:
    assert sorted(curve.k) == list(range(2, 12))
    for fit in curve.itertuples():
        assert (fit.num_rows, len(fit.centres)) == (len(scaled), fit.k)
        assert fit.inertia == pytest.approx(
            squared_distances(scaled, fit.centres).min(axis=1).sum()
        )
        assert_near_optimal_centres(scaled, fit.centres, margin=0.1)


def test_segment_customers(spark, data_dir, outputs):
    source = (
        read_pandas(data_dir, CUSTOMERS)
        .set_index("customer_id")
        .sort_index()[segments.FEATURES]
    )
    result = segments.segment_customers(spark, data_dir, outputs.folder).toPandas()
    result = result.set_index("customer_id").sort_index()
    np.testing.assert_allclose(
        result[["income_z", "score_z"]], standardise_columns(source), atol=1e-12
    )
    assert result.cluster.notna().equals(source.notna().all(axis=1))
    assigned = result.dropna()
    assert_near_optimal_labels(assigned[["income_z", "score_z"]], assigned.cluster, 3)
    centroids = source.dropna().groupby(assigned.cluster).transform("mean")
    np.testing.assert_allclose(
        assigned[["centroid_income", "centroid_score"]], centroids
    )

    labelled = outputs.read("labelled")
    assert "gender" not in labelled.columns and "gender_Male" in labelled.columns
    assert (
        labelled.count(),
        outputs.read("centres").count(),
        outputs.read("centroids").count(),
    ) == (len(source), 3, 3)


def test_fit_segments_reports_centres_centroids_and_inertia(spark, data_dir):
    source = read_pandas(data_dir, CUSTOMERS)[segments.FEATURES]
    scaled = standardise_columns(source).dropna()
    result = segments.fit_segments(spark, data_dir).toPandas().sort_values("cluster")
    centres = result.filter(like="centre_").to_numpy()
    labels = assert_near_optimal_centres(scaled, centres, margin=0.01, drift=0.01)
    assert list(result.num_rows) == list(np.bincount(labels))
    np.testing.assert_allclose(
        result.filter(like="mean_"), source.dropna().groupby(labels).mean()
    )
    np.testing.assert_allclose(
        result.inertia,
        np.bincount(labels, squared_distances(scaled, centres).min(axis=1)),
    )


def test_elbow_curve_customers(spark, data_dir):
    scaled = standardise_columns(
        read_pandas(data_dir, CUSTOMERS)[segments.FEATURES]
    ).dropna()
    assert_valid_elbow_curve(
        segments.elbow_curve_customers(spark, data_dir).toPandas(), scaled
    )


def test_default_settings_match_inertia_of_extended_search(spark, small_data):
    scaled = spark.createDataFrame(
        standardise_columns(
            read_pandas(small_data, CUSTOMERS)[segments.FEATURES]
        ).dropna()
    )
    extended_settings = KMeansSettings(oversampling=16, num_starts=20, patience=30)
    extended_fits = fit_kmeans_for_each_k(
        scaled, segments.FEATURES, range(2, 12), settings=extended_settings
    )
    for k, fit in fit_kmeans_for_each_k(
        scaled, segments.FEATURES, range(2, 12)
    ).items():
        assert fit.inertia <= extended_fits[k].inertia * (1 + 1e-9)


def test_kmeans_sweep_customers(spark, data_dir):
    candidates = (
        segments.kmeans_sweep_customers(spark, data_dir).toPandas().groupby("k")
    )
    assert candidates.size().to_dict() == dict.fromkeys(
        range(2, 6), len(read_pandas(data_dir, CUSTOMERS))
    )
    for k, labelled in candidates:
        assert_near_optimal_labels(
            standardise_columns(labelled[segments.FEATURES]).dropna(),
            labelled.cluster.dropna(),
            k,
        )


def test_pick_k_from_elbow(spark, data_dir, outputs):
    assigned = (
        segments.pick_k_from_elbow(spark, data_dir, outputs.folder).toPandas().dropna()
    )
    (chosen,) = outputs.read("elbow_curve").filter("is_chosen").collect()
    assert set(assigned.k) == {chosen.k} and 2 < chosen.k < 11
    assert_near_optimal_labels(
        assigned[["income_z", "score_z"]], assigned.cluster, chosen.k
    )


def test_segment_customers_holdout(spark, data_dir):
    prepared = customers.prepare_customers(spark, data_dir).toPandas()
    result = segments.segment_customers_holdout(spark, data_dir)
    centres = [
        row.centre
        for row in result.filter("split = 'train'").orderBy("cluster").collect()
    ]
    assert_near_optimal_centres(
        prepared[prepared.split == "train"][customers.NUMERIC_FEATURES],
        centres,
        drift=0.01,
    )
    distances = squared_distances(prepared[customers.NUMERIC_FEATURES], centres)
    prepared = prepared.assign(
        cluster=distances.argmin(axis=1), distance=distances.min(axis=1)
    )
    expected = [
        (
            split,
            int(cluster),
            int((prepared.split == split).sum()),
            len(group),
            group.distance.mean(),
            centres[cluster],
        )
        for (split, cluster), group in prepared.groupby(["split", "cluster"])
    ]
    assert_same_rows(result, expected)


def test_cluster_flowers_two_features(spark, data_dir, outputs):
    source = read_pandas(data_dir, FLOWERS).sort_values("row_id")
    result = (
        flowers.cluster_flowers_two_features(spark, data_dir, outputs.folder)
        .toPandas()
        .sort_values("row_id")
    )
    z_scores = result[["sepal_width_z", "petal_width_z"]]
    np.testing.assert_allclose(
        z_scores, standardise_columns(source[flowers.TWO_FEATURES]), atol=1e-12
    )
    assert list(result.species) == list(source.species)
    assert_near_optimal_labels(z_scores.dropna(), result.cluster.dropna(), 3)
    assert [
        outputs.read(name).count() for name in ("sample", "centres", "centroids")
    ] == [15, 3, 3]


def test_cluster_flowers_three_features(spark, data_dir):
    source = read_pandas(data_dir, FLOWERS)[flowers.THREE_FEATURES]
    scaled = standardise_columns(source).dropna()
    result = (
        flowers.cluster_flowers_three_features(spark, data_dir)
        .toPandas()
        .sort_values("cluster")
    )
    centres = result.filter(like="centre_").to_numpy()
    labels = assert_near_optimal_centres(scaled, centres)
    assert list(result.num_rows) == list(np.bincount(labels)) and set(
        result.total_rows
    ) == {len(scaled)}
    np.testing.assert_allclose(
        result.filter(like="mean_"), source.dropna().groupby(labels).mean()
    )
    np.testing.assert_allclose(
        result.inertia,
        np.bincount(labels, squared_distances(scaled, centres).min(axis=1)),
    )


def test_choose_k_flowers(spark, data_dir, outputs):
    source = read_pandas(data_dir, FLOWERS)
    curves = (
        flowers.choose_k_flowers(spark, data_dir, outputs.folder)
        .toPandas()
        .groupby("feature_set")
    )
    assert_valid_elbow_curve(
        curves.get_group("two"),
        standardise_columns(source[["petal_width", "sepal_width"]]).dropna(),
    )
    assert_valid_elbow_curve(
        curves.get_group("three"),
        standardise_columns(source[flowers.THREE_FEATURES]).dropna(),
    )
    assert outputs.read("candidates").count() == 4 * len(source)


def test_cluster_points_raw(spark, data_dir, usable_points, outputs):
    result = points.cluster_points_raw(spark, data_dir, outputs.folder).toPandas()
    assert sorted(result.line_no) == sorted(usable_points.index)
    assert_near_optimal_labels(
        result[["x", "y"]],
        result.cluster,
        2,
        slack=0.05 * usable_points.std(ddof=0).max(),
    )
    centroids = result.groupby("cluster")[["x", "y"]].transform("mean")
    np.testing.assert_allclose(result[["centroid_x", "centroid_y"]], centroids)
    assert (outputs.read("histograms").count(), outputs.read("centroids").count()) == (
        20,
        2,
    )


def test_cluster_points_scaled_separates_two_elongated_clusters(
    spark, data_dir, usable_points
):
    result = (
        points.cluster_points_scaled(spark, data_dir)
        .toPandas()
        .set_index("line_no")
        .loc[usable_points.index]
    )
    np.testing.assert_allclose(
        result[["x_z", "y_z"]], standardise_columns(usable_points), atol=1e-12
    )
    assert_near_optimal_labels(result[["x_z", "y_z"]], result.cluster, 2)
    assert pd.crosstab(result.cluster, usable_points.y > 5).max(
        axis=1
    ).sum() > 0.95 * len(result)


def test_compare_scaling(spark, data_dir, usable_points):
    result = points.compare_scaling(spark, data_dir)
    overlaps = result.toPandas()
    raw = assert_near_optimal_centres(
        usable_points, overlaps.groupby("raw_cluster").raw_centre.first()
    )
    scaled = assert_near_optimal_centres(
        standardise_columns(usable_points),
        overlaps.groupby("scaled_cluster").scaled_centre.first(),
    )
    expected = [
        (
            int(raw_label),
            int(scaled_label),
            len(group),
            len(usable_points),
            group.x.mean(),
            group.y.mean(),
        )
        for (raw_label, scaled_label), group in usable_points.groupby([raw, scaled])
    ]
    assert_same_rows(result.drop("raw_centre", "scaled_centre"), expected)


def test_choose_k_points(spark, data_dir, usable_points, outputs):
    assert_valid_elbow_curve(
        points.choose_k_points(spark, data_dir, outputs.folder).toPandas(),
        standardise_columns(usable_points),
    )
    assert outputs.read("candidates").count() == 4 * len(usable_points)


def test_kmeans_from_centres_matches_lloyds_algorithm(spark, data_dir):
    coords = (
        read_pandas(data_dir, PROPERTIES)
        .sort_values("parcelid")[["latitude", "longitude"]]
        .dropna()
        .to_numpy()
    )
    centres, labels, iterations = run_lloyd_kmeans(coords, coords[:5])
    inertias = np.bincount(labels, ((coords - centres[labels]) ** 2).sum(axis=1))
    expected = [
        (n, *centres[n], int((labels == n).sum()), inertias[n], iterations)
        for n in range(5)
    ]
    assert_same_rows(regions.kmeans_from_centres(spark, data_dir), expected)


def test_kmeans_per_city(spark, data_dir):
    features = ["calculatedfinishedsquarefeet", "yearbuilt"]
    homes = read_pandas(data_dir, PROPERTIES)[
        ["parcelid", "regionidcity", *features]
    ].dropna()
    result = regions.kmeans_per_city(spark, data_dir).toPandas()
    assert sorted(result.parcelid) == sorted(homes.parcelid)
    actual_inertia = reference_inertia = 0.0
    for _, city in result.merge(homes).groupby("regionidcity"):
        scaled = standardise_columns(city[features])
        assert set(city.num_clusters) == {min(3, len(scaled.drop_duplicates()))}
        assert set(city.cluster) == set(range(city.num_clusters.iloc[0]))
        actual_inertia += inertia_of_labels(scaled, city.cluster)
        reference_inertia += best_inertia(scaled, 3)
    assert actual_inertia <= 1.05 * reference_inertia


@pytest.mark.parametrize(
    "job, num_rows",
    [
        (segments.segment_customers, 0),
        (segments.elbow_curve_customers, 10),
        (segments.kmeans_sweep_customers, 0),
        (segments.pick_k_from_elbow, 0),
        (segments.segment_customers_holdout, 0),
        (flowers.cluster_flowers_two_features, 0),
        (flowers.cluster_flowers_three_features, 0),
        (flowers.choose_k_flowers, 20),
        (points.cluster_points_raw, 0),
        (points.cluster_points_scaled, 0),
        (points.compare_scaling, 0),
        (points.choose_k_points, 10),
        (regions.kmeans_from_centres, 0),
        (regions.kmeans_per_city, 0),
        (explore.cluster_error_tests, 0),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_empty_tables_produce_no_clusters(spark, empty_data, job, num_rows):
    assert len(job(spark, empty_data).collect()) == num_rows


def test_cluster_error_tests(spark, data_dir, outputs):
    result = (
        explore.cluster_error_tests(spark, data_dir, outputs.folder)
        .toPandas()
        .sort_values("cluster")
    )
    train = (
        outputs.read("train_clusters")
        .toPandas()
        .dropna(subset=["logerror", "yearbuilt"])
    )
    labels = assert_near_optimal_centres(
        standardise_columns(train[explore.CLUSTER_FEATURES]), result.centre
    )
    assert list(train.cluster) == list(labels)
    for ttest in result.itertuples():
        in_cluster = train.logerror[labels == ttest.cluster]
        rest = train.logerror[labels != ttest.cluster]
        assert (ttest.total_rows, ttest.n_a, ttest.n_b) == (
            len(train),
            len(in_cluster),
            len(rest),
        )
        assert (ttest.mean_a, ttest.mean_b) == pytest.approx(
            (in_cluster.mean(), rest.mean())
        )
        assert ttest.welch_t == pytest.approx(
            (in_cluster.mean() - rest.mean()) / np.hypot(in_cluster.sem(), rest.sem())
        )
