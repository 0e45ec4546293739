"""Tests that exact quantiles match NumPy across a range of value distributions."""

import math
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright import workspace
from tablewright.operators import joins, quantiles
from tablewright.operators.quantiles import column_quantiles, group_quartiles
from tablewright.workspace import create_constant_table
from tests.helpers import assert_same_rows

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.75, 0.999, 1]

_rng = np.random.default_rng(3)
DISTRIBUTIONS = pd.DataFrame(
    {
        "normal": _rng.normal(size=5001),
        "a_third_equal": np.where(
            _rng.random(5001) < 1 / 3, 0.1, _rng.normal(size=5001)
        ),
        "neighbouring_doubles": 1 + _rng.integers(0, 3000, 5001) * 2.0**-52,
        "nested_clumps": 1
        + 2.0 ** -_rng.choice([13, 35, 35, 35], 5001) * _rng.random(5001),
        "every_magnitude": _rng.choice([-1, 1], 5001)
        * 10.0 ** _rng.uniform(-320, 307, 5001),
        "few_whole_numbers": _rng.integers(0, 6, 5001).astype(float),
        "floor_areas": _rng.integers(0, 4000, 5001).astype(float),
    }
)


@pytest.fixture(
    autouse=True,
    scope="module",
    params=[quantiles.MAX_SORTED_VALUES, 0],
    ids=["sorting", "dividing"],
)
def either_way_to_narrow(request):
    """Run each test with the default sort limit, then with a zero limit so no search interval is sorted."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quantiles, "MAX_SORTED_VALUES", request.param)
        yield


def test_quartiles_interpolate_and_skip_missing_values(table):
    df = table(
        "x int, y double", (1, None), (2, math.nan), (3, None), (4, None), (None, None)
    )
    actual = column_quantiles(df, ["x", "y"], [0.25, 0.5, 0.75])
    assert actual == {"x": (4, [1.75, 2.5, 3.25]), "y": (0, [None, None, None])}


@pytest.mark.parametrize(
    "columns, most_passes",
    [(list(DISTRIBUTIONS), 3), (["few_whole_numbers", "floor_areas"], 1)],
)
def test_quantiles_take_at_most_three_passes_for_any_distribution(
    spark, monkeypatch, columns, most_passes
):
    monkeypatch.setattr(quantiles, "pin", Mock(wraps=workspace.pin))
    actual = column_quantiles(
        spark.createDataFrame(DISTRIBUTIONS), columns, PROBABILITIES
    )
    assert quantiles.pin.call_count <= most_passes
    for name in columns:
        assert actual[name].values == list(
            np.quantile(DISTRIBUTIONS[name], PROBABILITIES)
        )


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e300, 1e300) | st.sampled_from([0.0, -0.0, 1.0, 1.0000001]),
        min_size=1,
        max_size=40,
    )
)
def test_quantiles_match_numpy_for_arbitrary_floats(spark, values):
    actual = column_quantiles(
        create_constant_table(spark, zip(values), "x double"), ["x"], PROBABILITIES
    )["x"]
    lower, upper = (
        np.quantile(values, PROBABILITIES, method=method)
        for method in ("lower", "higher")
    )
    fractions = np.array(PROBABILITIES) * (len(values) - 1) % 1
    assert actual.values == list(lower + (upper - lower) * fractions)


def test_quantile_search_converges_with_infinite_values(table):
    df = table("x double", -math.inf, *(1e300 * n for n in range(1, 8)), math.inf)
    assert column_quantiles(df, ["x"], [0, 0.5, 1])["x"].values == [
        -math.inf,
        4e300,
        math.inf,
    ]


@pytest.mark.parametrize("too_many_groups", [False, True])
def test_group_quartiles_match_pandas(
    spark, monkeypatch, without_broadcasts, too_many_groups
):
    if too_many_groups:
        monkeypatch.setattr(workspace, "MAX_PINNED_ROWS", 5)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    groups = np.where(
        DISTRIBUTIONS.a_third_equal == 0.1, 0, np.arange(len(DISTRIBUTIONS)) % 300
    )
    pdf = DISTRIBUTIONS[["nested_clumps"]].assign(g=groups)
    expected = pdf.groupby("g").nested_clumps.quantile([0.25, 0.5, 0.75]).unstack()
    actual = (
        group_quartiles(spark.createDataFrame(pdf), ["g"], "nested_clumps")
        .orderBy("g")
        .drop("g")
        .toPandas()
    )
    np.testing.assert_allclose(actual, expected, rtol=5e-16)


def test_group_quartiles_exclude_null_keys_and_values(table):
    df = table("g string, x int", ("a", 1), ("a", 3), (None, 5), ("b", None))
    assert_same_rows(group_quartiles(df, ["g"], "x"), [("a", 1.5, 2.0, 2.5)])


def test_quantiles_reject_out_of_range_probabilities(table):
    with pytest.raises(ValueError):
        column_quantiles(table("x int", 1), ["x"], [25])
