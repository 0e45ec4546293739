"""Ordinary least squares on a few numeric features and one categorical feature of any cardinality.

The categorical feature is not one-hot encoded. By the Frisch-Waugh-Lovell theorem, the slopes follow from the
within-level moments, and each level's coefficient then follows from its means. The model is therefore fitted
with a single aggregation, and the size of the linear system depends only on the number of numeric features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row

from tablewright.functions.distributions import t_two_sided_p_value
from tablewright.functions.missing import as_double
from tablewright.functions.sql import (
    sum_of,
    array_of,
    double,
    literal,
    aliased_columns,
    quote,
    quote_all,
)
from tablewright.operators.filters import filter_not_null
from tablewright.operators.joins import join_group_stats
from tablewright.workspace import create_constant_table, pin

# A fraction of a sum of squares at or below this threshold is treated as floating-point error.
_NUMERICAL_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _LeastSquaresSolution:
    slopes: np.ndarray
    inverse_scatter: np.ndarray
    error_variance: float
    degrees_of_freedom: int


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. ``solution`` is None if the terms are collinear or no degrees of freedom remain.

    Attributes:
        levels: per-level row count (``_rows``) and means (``_means``) of the numeric features, then the target.
        baseline: the ``levels`` row for the reference (lowest) level, which has no coefficient of its own.
    """

    measures: Sequence[str]
    category: str
    num_rows: int
    target_mean: float | None
    levels: DataFrame
    baseline: Row | None
    solution: _LeastSquaresSolution | None

    def terms(self) -> DataFrame:
        """Return the ``coefficient``, ``std_error``, ``t_value`` and two-sided ``p_value`` of each ``term``.

        The terms are ``intercept``, the numeric features, and ``<category>_<level>`` for each non-baseline level.
        """
        category_col = quote(self.category)
        baseline_level = literal(self.baseline and self.baseline[self.category])
        non_baseline_df = self.levels.filter(f"{category_col} != {baseline_level}")
        non_baseline_df = non_baseline_df.selectExpr(
            "*", f"concat({literal(f'{self.category}_')}, {category_col}) AS term"
        )
        if self.solution is None:
            fixed_terms = [(term, None, None) for term in ("intercept", *self.measures)]
            coefficient = std_error = degrees_of_freedom = "double(NULL)"
        else:
            fixed_terms = self._fixed_terms()
            degrees_of_freedom = literal(self.solution.degrees_of_freedom)
            coefficient, std_error = self._level_term()
        schema = "term string, coefficient double, std_error double"
        return (
            create_constant_table(self.levels.sparkSession, fixed_terms, schema)
            .union(non_baseline_df.selectExpr("term", coefficient, std_error))
            .selectExpr("*", "try_divide(coefficient, std_error) AS t_value")
            .selectExpr(
                "*", f"{t_two_sided_p_value('t_value', degrees_of_freedom)} AS p_value"
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, null if there is no solution. Unseen levels fall back to the baseline."""
        if self.solution is None:
            return df.selectExpr("*", "double(NULL) AS prediction")
        means = f"coalesce(_means, {literal(self.baseline['_means'])})"
        deviations = [
            f"({as_double(name)} - {means}[{i}])"
            for i, name in enumerate(self.measures)
        ]
        prediction = f"{means}[{len(deviations)}] + {_weighted_sum_expr(self.solution.slopes, deviations)}"
        joined_df = join_group_stats(df, self.levels, [self.category], "left")
        return joined_df.selectExpr(
            *quote_all(df.columns), f"{prediction} AS prediction"
        )

    def _fixed_terms(self) -> list[tuple[str, float, float]]:
        solution, (*means, target_mean) = self.solution, self.baseline["_means"]
        variance_factors = [
            1 / self.baseline["_rows"] + means @ solution.inverse_scatter @ means
        ]
        variance_factors += np.diag(solution.inverse_scatter).tolist()
        coefficients = [
            float(target_mean - means @ solution.slopes),
            *solution.slopes.tolist(),
        ]
        std_errors = (
            math.sqrt(solution.error_variance * factor) for factor in variance_factors
        )
        return list(zip(("intercept", *self.measures), coefficients, std_errors))

    def _level_term(self) -> tuple[str, str]:
        """Build SQL for a level's coefficient and standard error from its mean differences to the baseline."""
        *diffs, target_diff = (
            f"(_means[{i}] - {double(mean)})"
            for i, mean in enumerate(self.baseline["_means"])
        )
        quadratic_form = _weighted_sum_expr(
            self.solution.inverse_scatter.ravel(),
            [f"{a} * {b}" for a, b in product(diffs, diffs)],
        )
        variance_factor = (
            f"1 / _rows + {double(1 / self.baseline['_rows'])} + {quadratic_form}"
        )
        coefficient = (
            f"{target_diff} - {_weighted_sum_expr(self.solution.slopes, diffs)}"
        )
        return (
            coefficient,
            f"sqrt({double(self.solution.error_variance)} * ({variance_factor}))",
        )


def fit_linear(
    df: DataFrame, target: str, measures: Sequence[str], category: str
) -> LinearFit:
    """Regress the target on one or more numeric features and a categorical feature, using complete rows only."""
    value_exprs = [as_double(name) for name in (*measures, target)]
    cross_products = [
        f"if(min({a}) < max({a}) AND min({b}) < max({b}), covar_pop({min(a, b)}, {max(a, b)}) * count(*), 0D)"
        for a, b in product(value_exprs, value_exprs)
    ]
    moments = aliased_columns(
        _rows="count(*)",
        _means=array_of(f"avg({expr})" for expr in value_exprs),
        _scatter=array_of(cross_products),
    )
    levels_df = pin(
        filter_not_null(df, [target, *measures, category])
        .groupBy(quote(category))
        .agg(*moments)
    )
    num_rows, num_levels, target_mean, scatter, baseline = levels_df.selectExpr(
        "coalesce(sum(_rows), 0)",
        "count(*)",
        f"sum(_rows * _means[{len(measures)}]) / sum(_rows)",
        array_of(f"sum(_scatter[{i}])" for i in range(len(cross_products))),
        f"min(struct({quote(category)}, _rows, _means))",
    ).first()
    degrees_of_freedom = num_rows - num_levels - len(measures)
    solution = (
        _solve_least_squares(
            np.reshape(scatter, (len(value_exprs), -1)), degrees_of_freedom
        )
        if degrees_of_freedom > 0
        else None
    )
    return LinearFit(
        measures,
        category,
        num_rows,
        target_mean,
        levels_df.drop("_scatter"),
        baseline,
        solution,
    )


def _solve_least_squares(
    scatter: np.ndarray, degrees_of_freedom: int
) -> _LeastSquaresSolution | None:
    """Solve the normal equations, scaling features to unit norm so the collinearity check is scale-invariant."""
    norms = np.sqrt(np.diag(scatter)[:-1])
    if not norms.all():
        return None
    correlations = scatter[:-1, :-1] / np.outer(norms, norms)
    if np.linalg.eigvalsh(correlations)[0] <= _NUMERICAL_TOLERANCE:
        return None
    inverse = np.linalg.inv(correlations) / np.outer(norms, norms)
    slopes = inverse @ scatter[:-1, -1]
    residual_ss = scatter[-1, -1] - slopes @ scatter[:-1, -1]
    variance = (
        residual_ss / degrees_of_freedom
        if residual_ss > _NUMERICAL_TOLERANCE * scatter[-1, -1]
        else 0.0
    )
    return _LeastSquaresSolution(slopes, inverse, float(variance), degrees_of_freedom)


def _weighted_sum_expr(weights: np.ndarray, terms: Sequence[str]) -> str:
    return sum_of(
        [
            f"({double(weight)} * {term})"
            for weight, term in zip(weights, terms, strict=True)
        ]
    )
