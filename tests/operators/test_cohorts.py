"""Tests for Welch's t-test, Levene's test and the underlying group moments."""

import math

import pytest

from tablewright.operators import cohorts
from tablewright.operators.cohorts import CohortComparison
from tablewright.operators.moments import group_moments, merge_moments
from tests.helpers import assert_same_rows, column, rows


@pytest.fixture
def samples(table):
    """Return a factory that builds a ``(g, x)`` DataFrame from one list of values per group."""
    return lambda *groups: table(
        "g int, x double", *[(g, x) for g, values in enumerate(groups) for x in values]
    )


def test_welch_and_levene_match_reference_values(samples):
    df = samples([1, 2, 3, 4, 5, None], [2, 4, 6, 8, 10, math.nan], [100])
    (result,) = cohorts.compare_cohorts(
        df, "x", [CohortComparison.of_values("g", 0, 1)]
    ).collect()
    assert result[:5] == ("g", 5, 5, 3.0, 6.0)
    assert result[5:10] == pytest.approx(
        (-1.897367, 5.882353, 0.107531, 2.057143, 0.189404), abs=1e-6
    )
    assert result[10:] == (False, False)


@pytest.mark.parametrize(
    "a, b", [([1, 2, 4], []), ([1, 2, 4], [3]), ([0.1] * 7, [0.7] * 11)]
)
def test_degenerate_cohorts_return_null_results(samples, a, b):
    (result,) = cohorts.compare_cohorts(
        samples(a, b), "x", [CohortComparison.at_threshold("g", 0)]
    ).collect()
    assert (result.n_a, result.n_b) == (len(a), len(b))
    assert set(result[5:]) == {None}


def test_levene_is_undefined_for_two_row_cohorts(samples):
    df = samples([0.1, 0.7], [0.3, 1.9], [5.1, 5.2])
    assert rows(cohorts.levene_test(df, "g", "x")) == [(3, 6, None, None, None)]


def test_welch_between_groups_compares_each_pair_once(samples):
    result = cohorts.welch_between_groups(
        samples([1, 2], [], [3], [4, 6], [5, 9]), "g", "x"
    )
    assert sorted(rows(result.select("g_a", "g_b"))) == [
        (0, 2),
        (0, 3),
        (0, 4),
        (2, 3),
        (2, 4),
        (3, 4),
    ]


def test_one_vs_rest_matches_two_sample_test(samples):
    df = samples([1, 2, 3, 4, 5], [2, 4], [6], [8, 10])
    (result,) = cohorts.welch_against_rest(df, "g", "x").filter("g = 0").collect()
    assert result[1:8] == pytest.approx(
        (5, 5, 3.0, 6.0, -1.897367, 5.882353, 0.107531), abs=1e-6
    )


def test_one_vs_rest_is_undefined_when_both_variances_are_zero(samples):
    result = cohorts.welch_against_rest(
        samples([0.1] * 3, [0.7] * 7, [0.7] * 6), "g", "x"
    ).orderBy("g")
    assert [t is None for t in column(result, "welch_t")] == [True, False, False]


def test_one_vs_rest_is_undefined_for_single_group(samples):
    assert rows(cohorts.welch_against_rest(samples([1, 3]), "g", "x")) == [
        (0, 2, 0, 2.0, *[None] * 5)
    ]


def test_merged_moments_match_moments_of_union(samples):
    first = samples([1e9 + 1, 1e9 + 2], [None], [3, 4], [])
    second = samples([1e9 + 6], [5, 7], [], [None])
    merged = merge_moments(
        group_moments(first, ["g"], "x"), group_moments(second, ["g"], "x"), ["g"]
    )
    assert_same_rows(merged, group_moments(first.union(second), ["g"], "x"))
