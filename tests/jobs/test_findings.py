"""Tests that compare correlations, regression and cluster charts with pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from tablewright.plans import flowers, points
from tablewright.plans.cluster_charts import FLOWER_AXES, cluster_charts
from tablewright.plans.customers import segments
from tablewright.plans.properties import explore, prepare
from tablewright.sources.catalog import CUSTOMERS, FLOWERS
from tests.helpers import (
    assert_near_optimal_centres,
    assert_same_rows,
    equal_width_bins,
    fit_least_squares,
    read_pandas,
    rows,
)


@pytest.mark.parametrize("data_dir", ["medium_data", "awkward_data"], indirect=True)
def test_correlations_and_regression_match_reference(spark, data_dir, outputs):
    prepare.split_features_target(spark, data_dir, outputs.folder)
    splits = {
        name: outputs.read(name).toPandas().dropna(subset="logerror")
        for name in ("train", "validate", "test")
    }

    variables = splits["train"].reindex(
        columns=["logerror", *explore.CORRELATION_COLUMNS]
    )
    actual = (
        explore.correlate_properties(spark, data_dir, outputs.folder)
        .toPandas()
        .set_index(["column_a", "column_b"])
    )
    assert len(actual) == 66 and all(a < b for a, b in actual.index)
    assert list(actual.num_rows) == [
        len(variables[list(pair)].dropna()) for pair in actual.index
    ]
    for method in ("pearson", "spearman"):
        matrix = variables.corr(method)
        np.testing.assert_allclose(
            actual[f"{method}_r"],
            [matrix.loc[pair] for pair in actual.index],
            atol=1e-10,
        )

    splits = {
        name: df.dropna(subset=["fips", *explore.REGRESSION_FEATURES])
        for name, df in splits.items()
    }
    train, *held_out = splits.values()
    terms, predict = fit_least_squares(
        train, "logerror", explore.REGRESSION_FEATURES, "fips"
    )
    models = predict, lambda _: train.logerror.mean()
    rmses = [
        float(np.sqrt(np.mean((df.logerror - model(df)) ** 2)))
        for model in models
        for df in held_out
    ]
    result = explore.regress_error(spark, data_dir, outputs.folder)
    assert_same_rows(
        result.drop("p_value"), [(*term, len(train), *rmses) for term in terms]
    )


def test_analysis_jobs_handle_empty_tables(spark, empty_data, outputs):
    correlations = rows(explore.correlate_properties(spark, empty_data, outputs.folder))
    assert len(correlations) == 66 and {row[2:] for row in correlations} == {
        (0, None, None, None, None)
    }
    terms = rows(explore.regress_error(spark, empty_data, outputs.folder))
    assert len(terms) == 5 and {row[1:] for row in terms} == {
        (*[None] * 4, 0, *[None] * 4)
    }
    assert rows(cluster_charts(spark, empty_data)) == []


def test_cluster_charts_count_every_clustered_row(spark, awkward_data):
    customers_df = read_pandas(awkward_data, CUSTOMERS)
    flowers_df = read_pandas(awkward_data, FLOWERS)
    valid_points = (
        points.read_points_csv(spark, awkward_data)
        .filter("status = 'ok'")
        .toPandas()[points.AXES]
    )
    chart_inputs = {
        "segment_customers": (customers_df[segments.FEATURES], segments.FEATURES),
        "cluster_flowers_two_features": (flowers_df[flowers.TWO_FEATURES], FLOWER_AXES),
        "cluster_flowers_three_features": (
            flowers_df[flowers.THREE_FEATURES],
            FLOWER_AXES,
        ),
        "cluster_points_raw": (valid_points, points.AXES),
        "cluster_points_scaled": (valid_points, points.AXES),
    }
    charts = (
        cluster_charts(spark, awkward_data)
        .toPandas()
        .sort_values(["x_bin", "y_bin"])
        .groupby("chart")
    )
    for name, (source, axes) in chart_inputs.items():
        cells, complete_rows = charts.get_group(name), source.dropna()
        offset, scale = source.mean(), source.std(ddof=0)
        drift = 0.05 * scale.min() if name.endswith("raw") else 0.01
        if name.endswith("raw"):
            offset, scale = 0 * offset, scale / scale
        labels = assert_near_optimal_centres(
            (complete_rows - offset) / scale, cells.centres.iloc[0], drift=drift
        )
        np.testing.assert_allclose(
            list(cells.centroids.iloc[0]), complete_rows[axes].groupby(labels).mean()
        )
        (x_bins, x_edges), (y_bins, y_edges) = (
            equal_width_bins(complete_rows[axis]) for axis in axes
        )
        expected = pd.crosstab([x_bins, y_bins], labels)
        assert list(zip(cells.x_bin, cells.y_bin)) == list(expected.index)
        assert np.array_equal(list(cells.cluster_rows), expected) and list(
            cells.num_rows
        ) == list(expected.sum(axis=1))
        edges = np.column_stack([x_edges[cells.x_bin], y_edges[cells.y_bin]])
        np.testing.assert_allclose(cells[["x_lower", "y_lower"]], edges)
        scaled_edges = (edges - offset[axes].to_numpy()) / scale[axes].to_numpy()
        np.testing.assert_allclose(cells[["x_lower_fit", "y_lower_fit"]], scaled_edges)
