"""Tests that generated SQL expressions evaluate to the expected values."""

import datetime
import math
from decimal import Decimal

import numpy as np
import pytest

from tablewright.functions.bins import interval_label, left_closed_edges
from tablewright.functions.distributions import f_upper_tail, t_two_sided_p_value
from tablewright.functions.sql import sum_of, double, literal, quote
from tests.awkward_tables import ADVERSARIAL_STRINGS


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(evaluate):
    numbers = [
        -(2**63),
        2**63 - 1,
        0.1 + 0.2,
        -5e-324,
        1.7976931348623157e308,
        -math.inf,
        Decimal("-1.50"),
    ]
    values = [
        None,
        True,
        *numbers,
        datetime.date(2017, 2, 28),
        [[1.5], [-2.5]],
        *ADVERSARIAL_STRINGS,
    ]
    assert evaluate(*map(literal, values)) == values


def test_quote_escapes_special_column_names(spark):
    names = ["a.b", "a`b", "select", "a b", ""]
    assert (
        spark.range(1)
        .selectExpr(*["id"] * 5)
        .toDF(*names)
        .selectExpr(*map(quote, names))
        .columns
        == names
    )


def test_sum_of_many_terms_avoids_stack_overflow(evaluate):
    assert evaluate(sum_of(["1"] * 3000), sum_of([])) == [3000, 0]


def test_histogram_edges_match_numpy():
    assert left_closed_edges(0.1, 7.3, 10) == list(
        np.histogram_bin_edges([0.1, 7.3], 10)
    )
    assert left_closed_edges(4.0, 4.0, 10) == list(np.histogram_bin_edges([4.0], 10))


@pytest.mark.parametrize("edges", [[], [1], [1, 1], [0, 2, 1]])
def test_interval_label_rejects_too_few_or_non_increasing_edges(edges):
    with pytest.raises(ValueError):
        interval_label("x", edges)


@pytest.mark.parametrize("t", [0.0, 1e-9, 1e-3, 0.5, -1.96, 7.0, 30.0])
def test_t_p_values_match_closed_forms(evaluate, t):
    p_df1, p_df2, p_large_df = evaluate(
        *(t_two_sided_p_value(double(t), double(df)) for df in (1, 2, 1e15))
    )
    assert p_df1 == pytest.approx(1 - 2 * math.atan(abs(t)) / math.pi, rel=1e-8)
    assert p_df2 == pytest.approx(1 - abs(t) / math.sqrt(2 + t * t), rel=1e-8)
    assert p_large_df == pytest.approx(
        math.erfc(abs(t) / math.sqrt(2)), rel=1e-8, abs=0
    )


@pytest.mark.parametrize("denominator_df", [3, 1e4, 1.9e7, 2.1e7, 1e12])
@pytest.mark.parametrize("statistic", [0.01, 3.0, 200.0])
def test_f_upper_tail_matches_closed_form_at_any_sample_size(
    evaluate, statistic, denominator_df
):
    expected = math.exp(
        -denominator_df / 2 * math.log1p(2 * statistic / denominator_df)
    )
    (p_value,) = evaluate(f_upper_tail(double(statistic), "2", double(denominator_df)))
    assert p_value == pytest.approx(expected, rel=1e-7, abs=0)


def test_t_p_value_handles_null_and_extreme_statistics(evaluate):
    p_value_exprs = [
        t_two_sided_p_value(t, df)
        for t in ("NULL", "40", "1e9D", "1e200D")
        for df in ("1e5D", "1e12D")
    ]
    assert evaluate(*p_value_exprs) == [None, None, *[0.0] * 6]
