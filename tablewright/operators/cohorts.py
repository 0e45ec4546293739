"""Cohort comparisons: Welch's t-test for means and Levene's test for variances.

Rows are first aggregated to a few moments per cohort, and the tests are computed from those. Missing
values are excluded. An undefined test returns null for both its statistic and its significance flag.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tablewright.functions.distributions import f_upper_tail, t_two_sided_p_value
from tablewright.functions.missing import as_double
from tablewright.functions.sql import (
    array_of,
    double,
    literal,
    aliased_columns,
    quote,
    quote_all,
    struct_of,
)
from tablewright.operators.filters import comparison_condition, filter_not_null
from tablewright.operators.joins import join_group_stats
from tablewright.operators.moments import (
    SAMPLE_VARIANCE,
    group_moments,
    moment_aggregates,
)
from tablewright.operators.ordering import with_global_row_number
from tablewright.operators.quantiles import group_quantiles, select_group_values
from tablewright.workspace import create_constant_table, pin

ALPHA = 0.05
COHORT_KEYS = ("question", "cohort")

_WELCH_INPUTS = {"n": "num_values", "mean": "mean_value", "variance": SAMPLE_VARIANCE}


@dataclass(frozen=True)
class CohortComparison:
    """A named comparison of two cohorts, each defined by an ``(operator, value)`` predicate on one column."""

    question: str
    column: str
    cohort_a: tuple[str, Any]
    cohort_b: tuple[str, Any]

    @classmethod
    def of_values(
        cls, column: str, value_a: Any, value_b: Any, question: str | None = None
    ) -> CohortComparison:
        """Compare the rows of one category with those of another."""
        return cls(question or column, column, ("=", value_a), ("=", value_b))

    @classmethod
    def at_threshold(
        cls, column: str, threshold: float, question: str | None = None
    ) -> CohortComparison:
        """Compare the rows at or below a threshold with those above it."""
        return cls(question or column, column, ("<=", threshold), (">", threshold))


def cohort_values(
    df: DataFrame, column: str, comparisons: Sequence[CohortComparison]
) -> DataFrame:
    """Return the column as ``value``, once for each ``question`` that assigns the row to ``cohort`` a or b."""
    memberships = array_of(
        struct_of(
            question=literal(comparison.question),
            cohort=f"""CASE WHEN {comparison_condition(df, comparison.column, *comparison.cohort_a)} THEN 'a'
                            WHEN {comparison_condition(df, comparison.column, *comparison.cohort_b)} THEN 'b' END""",
        )
        for comparison in comparisons
    )
    tagged_df = filter_not_null(df, [column]).selectExpr(
        f"inline({memberships})", f"{as_double(column)} AS value"
    )
    return tagged_df.filter("cohort IS NOT NULL")


def compare_cohorts(
    df: DataFrame,
    column: str,
    comparisons: Sequence[CohortComparison],
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Welch's and Levene's tests, returning one row of results and significance flags per comparison.

    All comparisons share the same scans of the input, which run eagerly.
    """
    moments_df = _cohort_moments(cohort_values(df, column, comparisons))
    welch_df = welch_by_question(
        moments_df.select(*COHORT_KEYS, "of_values.*"), comparisons, alpha
    )
    levene_df = _levene_test_by_question(moments_df, alpha)
    return welch_df.join(levene_df, "question", "left").select(
        *welch_df.drop("means_differ").columns,
        "levene_w",
        "levene_p",
        "variances_differ",
        "means_differ",
    )


def welch_by_question(
    moments_df: DataFrame, comparisons: Sequence[CohortComparison], alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's test for each comparison from the moments of ``cohort_values``. Cohorts may be empty."""
    pivot_exprs = {
        f"{name}_{cohort}": f"max(if(cohort = '{cohort}', {expr}, NULL))"
        for cohort in "ab"
        for name, expr in _WELCH_INPUTS.items()
    }
    questions_df = create_constant_table(
        moments_df.sparkSession,
        [(comparison.question,) for comparison in comparisons],
        "question string",
    )
    pairs_df = (
        moments_df.unionByName(questions_df, allowMissingColumns=True)
        .groupBy("question")
        .agg(*aliased_columns(**pivot_exprs))
    )
    return _welch_t_test(pairs_df.fillna({"n_a": 0, "n_b": 0}), ["question"], alpha)


def welch_between_groups(
    df: DataFrame, group_col: str, column: str, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's test for every pair of groups, with the lower group value as ``<group_col>_a``.

    Only the one-row group summaries are joined, each to the groups that follow it in sort order.
    """
    moments_df = group_moments(
        select_group_values(df, [group_col], column), [group_col], "value"
    )
    groups_df = pin(with_global_row_number(moments_df, [quote(group_col)], "_place"))
    num_groups = groups_df.count()

    def select_join_side(suffix: str, join_key_expr: str) -> DataFrame:
        input_exprs = {group_col: quote(group_col), **_WELCH_INPUTS}
        return groups_df.select(
            *aliased_columns(
                _partner=join_key_expr,
                **{f"{name}_{suffix}": expr for name, expr in input_exprs.items()},
            )
        )

    later_positions_expr = f"explode(if(_place < {num_groups}, sequence(_place + 1, {num_groups}L), array()))"
    pairs_df = join_group_stats(
        select_join_side("a", later_positions_expr),
        select_join_side("b", "_place"),
        ["_partner"],
    )
    return _welch_t_test(pairs_df, [f"{group_col}_a", f"{group_col}_b"], alpha)


def welch_against_rest(
    df: DataFrame, group_col: str, column: str, alpha: float = ALPHA
) -> DataFrame:
    """Run a one-vs-rest Welch's test of each group (cohort a) against all other groups combined (cohort b)."""
    moments_df = pin(
        group_moments(
            select_group_values(df, [group_col], column), [group_col], "value"
        )
    )
    group_exprs = {f"{name}_a": expr for name, expr in _WELCH_INPUTS.items()}
    rest_exprs = {
        f"{name}_b": expr for name, expr in _complement_moments(moments_df).items()
    }
    return _welch_t_test(
        moments_df.select(
            quote(group_col), *aliased_columns(**group_exprs, **rest_exprs)
        ),
        [group_col],
        alpha,
    )


def levene_test(
    df: DataFrame, group_col: str, column: str, alpha: float = ALPHA
) -> DataFrame:
    """Run Levene's test for equal variance of the column across groups, returning a single row.

    All scans of the input run eagerly.
    """
    values_df = select_group_values(df, [group_col], column).selectExpr(
        "'all' AS question", f"{quote(group_col)} AS cohort", "value"
    )
    # The global aggregate is only here so that an empty input still produces one row.
    return _levene_test_by_question(_cohort_moments(values_df), alpha).agg(
        *aliased_columns(
            num_cohorts="coalesce(max(num_cohorts), 0)",
            num_rows="coalesce(max(num_rows), 0)",
            **{
                name: f"max({name})"
                for name in ("levene_w", "levene_p", "variances_differ")
            },
        )
    )


def _complement_moments(moments_df: DataFrame) -> dict[str, str]:
    """Return SQL for the count, mean and variance of all other groups, by subtracting each group from the totals."""
    total_count, overall_mean, overall_min, overall_max = moments_df.selectExpr(
        "coalesce(sum(num_values), 0)",
        "sum(num_values * mean_value) / sum(num_values)",
        "min(min_value)",
        "max(max_value)",
    ).first()
    mean_diff = f"(mean_value - {double(overall_mean)})"
    # Subtraction leaves rounding error when the other groups are constant, so detect that case explicitly:
    # all of their values equal the overall minimum, or all equal the overall maximum.
    count_at_min = f"if(max_value = {double(overall_min)}, num_values, 0)"
    count_at_max = f"if(min_value = {double(overall_max)}, num_values, 0)"
    total_sum_squares, total_at_min, total_at_max = moments_df.selectExpr(
        f"sum(sum_squares + num_values * pow({mean_diff}, 2))",
        f"sum({count_at_min})",
        f"sum({count_at_max})",
    ).first()
    rest_count = f"({total_count} - num_values)"
    is_constant = f"{rest_count} IN ({literal(total_at_min)} - {count_at_min}, {literal(total_at_max)} - {count_at_max})"
    rest_sum_squares = f"greatest({double(total_sum_squares)} - sum_squares - pow({mean_diff}, 2) * num_values * {total_count} / {rest_count}, 0D)"
    return {
        "n": rest_count,
        "mean": f"{double(overall_mean)} - try_divide({mean_diff} * num_values, {rest_count})",
        "variance": f"CASE WHEN {rest_count} < 2 THEN NULL WHEN {is_constant} THEN 0D ELSE {rest_sum_squares} / ({rest_count} - 1) END",
    }


def _welch_t_test(pairs_df: DataFrame, keys: Sequence[str], alpha: float) -> DataFrame:
    """Compute Welch's two-sided t-test (1947) from the ``n``, ``mean`` and ``variance`` of cohorts a and b."""
    summary_cols = [*quote_all(keys), "n_a", "n_b", "mean_a", "mean_b"]
    squared_errors_df = pairs_df.selectExpr(
        "*", "variance_a / n_a AS u_a", "variance_b / n_b AS u_b"
    )
    degrees_of_freedom = "1 / (pow(u_a / (u_a + u_b), 2) / (n_a - 1) + pow(u_b / (u_a + u_b), 2) / (n_b - 1))"
    statistics_df = squared_errors_df.selectExpr(
        *summary_cols,
        "if(u_a + u_b > 0, (mean_a - mean_b) / sqrt(u_a + u_b), NULL) AS welch_t",
        f"if(u_a + u_b > 0, {degrees_of_freedom}, NULL) AS welch_df",
    )
    p_values_df = statistics_df.selectExpr(
        "*", f"{t_two_sided_p_value('welch_t', 'welch_df')} AS welch_p"
    )
    return p_values_df.selectExpr("*", f"welch_p < {double(alpha)} AS means_differ")


def _cohort_moments(values_df: DataFrame) -> DataFrame:
    """Compute each cohort's exact ``median``, then the moments of its values and absolute deviations in one more pass."""
    medians_df = group_quantiles(values_df, COHORT_KEYS, "value", [0.5]).selectExpr(
        *COHORT_KEYS, "quantile_value AS median"
    )
    deviations_df = join_group_stats(values_df, medians_df, COHORT_KEYS).selectExpr(
        "*", "abs(value - median) AS deviation"
    )
    aggregates = aliased_columns(
        of_values=struct_of(**moment_aggregates("value")),
        of_deviations=struct_of(**moment_aggregates("deviation")),
    )
    return pin(
        deviations_df.groupBy(*COHORT_KEYS, "median").agg(*aggregates), like=medians_df
    )


def _levene_test_by_question(moments_df: DataFrame, alpha: float) -> DataFrame:
    """Compute the Brown-Forsythe (1974) variant of Levene's test, centred on exact cohort medians."""
    cohorts_df = moments_df.select("question", "median", "of_deviations.*")
    overall_df = cohorts_df.groupBy("question").agg(
        *aliased_columns(overall_mean="sum(num_values * mean_value) / sum(num_values)")
    )
    # Two values are equidistant from their median, so ignore any spread caused only by rounding of that median.
    has_spread = f"max_value - min_value > {double(4 * sys.float_info.epsilon)} * (abs(median) + max_value)"
    by_question = cohorts_df.join(overall_df, "question").groupBy("question")
    sums_df = by_question.agg(
        *aliased_columns(
            num_cohorts="int(count(*))",
            num_rows="sum(num_values)",
            smallest="min(num_values)",
            between_cohorts="sum(num_values * pow(mean_value - overall_mean, 2))",
            within_cohorts=f"sum(if({has_spread}, sum_squares, 0D))",
        )
    )
    is_defined = "num_cohorts > 1 AND smallest > 1 AND within_cohorts > 0"
    statistic_expr = "(num_rows - num_cohorts) / (num_cohorts - 1) * between_cohorts / within_cohorts"
    statistics_df = sums_df.selectExpr(
        "question",
        "num_cohorts",
        "num_rows",
        f"if({is_defined}, {statistic_expr}, NULL) AS levene_w",
    )
    p_value_expr = f_upper_tail("levene_w", "num_cohorts - 1", "num_rows - num_cohorts")
    p_values_df = statistics_df.selectExpr("*", f"{p_value_expr} AS levene_p")
    return p_values_df.selectExpr(
        "*", f"levene_p < {double(alpha)} AS variances_differ"
    )
