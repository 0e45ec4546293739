"""Check correlations against pandas, and regressions against least squares with explicit dummy variables."""

import math

import numpy as np
import pandas as pd
import pytest

from tablewright.operators.correlation import correlate
from tablewright.operators.regression import fit_linear
from tests.helpers import assert_same_rows, column, fit_least_squares


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(2)
    tied = rng.integers(4, size=400).astype(float)
    pdf = pd.DataFrame(
        {
            "a": tied,
            "b": 1e9 + tied + rng.normal(size=400),
            "c": np.exp(-tied),
            "d": 7.0,
        }
    )
    pdf.loc[::7, "b"] = math.nan
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = correlate(
            spark.createDataFrame(pdf.reset_index()), "index", list(pdf)
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_pair = {(row.column_a, row.column_b): row for row in result}
    for pair in [("a", "b"), ("a", "c"), ("b", "c")]:
        complete = pdf[list(pair)].dropna()
        expected = (
            len(complete),
            (complete - complete.mean()).corr().iloc[0, 1],
            complete.rank().corr().iloc[0, 1],
        )
        assert (
            by_pair[pair].num_rows,
            by_pair[pair].pearson_r,
            by_pair[pair].spearman_r,
        ) == pytest.approx(expected)
    assert by_pair["a", "c"][-2:] == (-1, 0) and by_pair["a", "d"][2:] == (
        400,
        None,
        None,
        None,
        None,
    )


def test_correlation_p_value_for_four_rows(table):
    (row,) = correlate(
        table("id int, x int, y int", (1, 1, 1), (2, 2, 3), (3, 3, 2), (4, 4, 4)),
        "id",
        "xy",
    ).collect()
    # With two degrees of freedom, the two-sided p-value is 1 - |r|.
    assert row[3:] == pytest.approx((0.8, 0.2, 0.8, 0.2))


def test_regression_with_high_cardinality_categorical(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"g": rng.integers(300, size=900), "a": rng.normal(1e4, 50, 900)}
    )
    pdf["b"] = rng.random(900)
    pdf["y"] = 0.01 * pdf.a - pdf.b + np.sin(pdf.g) + rng.normal(size=900)
    model = fit_linear(spark.createDataFrame(pdf), "y", ["a", "b"], "g")
    expected, predict = fit_least_squares(pdf, "y", ["a", "b"], "g")
    assert_same_rows(model.terms().drop("p_value"), expected)
    unseen = pdf[:2].assign(g=[5, 999])
    assert column(
        model.predict(spark.createDataFrame(unseen)), "prediction"
    ) == pytest.approx(predict(unseen))


@pytest.mark.parametrize(
    "b, num_rows", [("2 * a + g", 50), ("0.1D", 50), ("cos(id)", 5), ("cos(id)", 0)]
)
def test_collinear_terms_or_too_few_rows_return_nulls(spark, b, num_rows):
    df = spark.range(num_rows).selectExpr(
        "id % 3 AS g", "sin(id) AS a", f"{b} AS b", "double(id) AS y"
    )
    terms = fit_linear(df, "y", ["a", "b"], "g").terms().collect()
    assert {"intercept", "a", "b"} <= {row.term for row in terms} and {
        row[1:] for row in terms
    } == {(None,) * 4}


def test_perfect_fit_has_null_t_statistics_and_p_values(spark):
    df = spark.range(50).selectExpr("0 AS g", "sin(id) AS a", "1 + 3 * sin(id) AS y")
    expected = [("intercept", 1.0, 0.0, None, None), ("a", 3.0, 0.0, None, None)]
    assert_same_rows(fit_linear(df, "y", ["a"], "g").terms(), expected)
