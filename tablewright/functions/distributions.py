"""Tail probabilities of the F and t distributions, evaluated inside the query plan.

The special functions come from Apache Commons Math, which ships with Spark.
"""

from __future__ import annotations

from tablewright.functions.sql import double

MIN_PROBABILITY = 1e-300

# Above this many denominator degrees of freedom, the argument of the incomplete beta function is
# so close to 1 that a double loses precision, while the function's gamma expansion is accurate.
LARGE_DEGREES_OF_FREEDOM = 1e7


def _call_special_function(class_name: str, method: str, *args: str) -> str:
    double_args = ", ".join(f"double({arg})" for arg in args)
    return f"double(reflect('org.apache.commons.math3.special.{class_name}', '{method}', {double_args}))"


def f_upper_tail(statistic: str, numerator_df: str, denominator_df: str) -> str:
    """Return the upper-tail probability of the F distribution, or null if the statistic is null.

    Very large samples use the leading term of the expansion by DiDonato and Morris (1992).
    """
    f, d1, d2 = (
        f"double({expr})" for expr in (statistic, numerator_df, denominator_df)
    )
    beta = _call_special_function(
        "Beta",
        "regularizedBeta",
        f"{d2} / ({d2} + {d1} * {f})",
        f"{d2} / 2",
        f"{d1} / 2",
    )
    gamma = _call_special_function(
        "Gamma",
        "regularizedGammaQ",
        f"{d1} / 2",
        f"({d2} / 2 + ({d1} - 2) / 4) * log1p({d1} * {f} / {d2})",
    )
    tail = f"if({d2} > {double(LARGE_DEGREES_OF_FREEDOM)} * {d1}, {gamma}, {beta})"
    underflows = f"{d1} * {f} = double('inf') OR {tail} < {double(MIN_PROBABILITY)}"
    return f"CASE WHEN {f} IS NULL THEN NULL WHEN {underflows} THEN 0D ELSE {tail} END"


def t_two_sided_p_value(statistic: str, degrees_of_freedom: str) -> str:
    """Return the two-sided p-value of a t statistic."""
    return f_upper_tail(f"pow({statistic}, 2)", "1", degrees_of_freedom)
