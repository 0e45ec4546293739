"""Tests for counts, summaries and chart statistics, validated against pandas and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import charts, counts, profile, sketches
from tablewright.operators.describe import describe
from tests.helpers import assert_same_rows, column, rows

SAMPLES = [
    [0.0, 1.0, 2.0],
    [n / 10 for n in range(1, 32)],
    [-3.0, -3.0],
    [0.0],
    [1e-9, 3e-9, 7e12],
]


@pytest.mark.parametrize("values", SAMPLES)
def test_histogram_matches_numpy(table, values):
    actual = counts.histogram(table("x double", *values, None, math.nan)).orderBy("bin")
    expected, edges = np.histogram(values)
    assert (column(actual, "num_rows"), column(actual, "upper_edge")) == (
        list(expected),
        list(edges[1:]),
    )


@pytest.mark.parametrize("values", SAMPLES)
def test_binned_value_counts_match_pandas(table, values):
    actual = counts.binned_value_counts(table("x double", *values, None)).orderBy("bin")
    bins, edges = pd.cut(values, 10, retbins=True)
    assert (column(actual, "num_rows"), column(actual, "lower_edge")) == (
        list(bins.value_counts()),
        list(edges[:-1]),
    )


def test_cut_excludes_the_lowest_edge(table):
    binned_df = counts.cut(
        table("x double", 0, 2, 2.5, 4, 5, None, math.nan), "x", [0, 2, 4], "bin"
    )
    assert column(binned_df, "bin") == [
        None,
        "(0, 2]",
        "(2, 4]",
        "(2, 4]",
        None,
        None,
        None,
    ]


def test_ranked_value_counts_break_ties_by_code_point(table):
    ranked_df = counts.ranked_value_counts(
        table("x string", "b", "b", "\U0001f3e0", "\uff5e", "", "B", None)
    )
    assert column(ranked_df.orderBy("frequency_rank"), "value") == [
        "b",
        "",
        "B",
        "\uff5e",
        "\U0001f3e0",
    ]


def test_describe_handles_single_value_and_all_null_columns(table):
    assert rows(describe(table("a int, b double, c string", (5, None, "x")))) == [
        ("a", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
        ("b", 0, None, None, None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    "schema, value, num_rows", [("x string", "a", 6), ("x int", 1, 23)]
)
def test_summarize_handles_string_only_and_numeric_only_schemas(
    table, schema, value, num_rows
):
    summary = rows(profile.summarize(table(schema, value, None)))
    assert len(summary) == num_rows
    assert {
        ("nulls_by_col", "x", "percent_rows_missing", 50.0),
        ("nulls_by_row", "*", "1", 1.0),
    } <= set(summary)


@pytest.mark.parametrize(
    "values, box",
    [
        ([1, 2, 3, 4, 7], (2.0, 3.0, 4.0, 1.0, 7.0, 0)),
        ([1, 2, 3, 4, 8], (2.0, 3.0, 4.0, 1.0, 4.0, 1)),
        ([0, 0, 0, 100], (0.0, 0.0, 25.0, 0.0, 25.0, 1)),
        ([5], (5.0, 5.0, 5.0, 5.0, 5.0, 0)),
    ],
)
def test_boxplot_whiskers_are_bounded_by_fences_and_quartiles(table, values, box):
    df = table("x int", *values).selectExpr("'g' AS g", "x")
    assert rows(charts.boxplot_stats(df, ["g"], "x")) == [("g", len(values), *box)]


def test_scatter_density_matches_histogram2d_with_shared_bin_edges(spark):
    rng = np.random.default_rng(1)
    points = pd.DataFrame(
        {"x": rng.integers(0, 21, 500) / 2, "y": rng.normal(size=500)}
    )
    points["odd"] = points.index % 2
    _, x_edges, y_edges = np.histogram2d(points.x, points.y)
    expected = [
        ("x", odd, i, j, x_edges[i], y_edges[j], int(count))
        for odd, group in points.groupby("odd")
        for (i, j), count in np.ndenumerate(
            np.histogram2d(group.x, group.y, [x_edges, y_edges])[0]
        )
        if count
    ]
    assert_same_rows(
        charts.scatter_density(spark.createDataFrame(points), ["x"], "y", by=["odd"]),
        expected,
    )


@pytest.mark.parametrize("where", ["id < 100", "id >= 9900", "id % 100 = 0"])
def test_frequent_keys_are_detected_regardless_of_partition_distribution(spark, where):
    keys_df = spark.range(10_000, numPartitions=7).selectExpr(
        f"if({where}, -1, id) AS key"
    )
    assert rows(sketches.frequent_keys(keys_df, "key", 0.01)) == [(-1, 100, 10_000)]
