"""Detect, remove and report outliers using interquartile range (IQR) bounds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tablewright.functions.missing import as_double
from tablewright.functions.sql import (
    all_of,
    to_column_map,
    double,
    literal,
    quote,
    struct_of,
)
from tablewright.operators.columns import drop_by_suffix, numeric_columns
from tablewright.operators.describe import describe
from tablewright.operators.grouping import aggregate_to_rows
from tablewright.operators.quantiles import Quantiles, column_quantiles

# The bounds lie this many IQRs beyond the quartiles (Tukey, 1977).
IQR_MULTIPLIER = 1.5
SIDES = ("upper", "lower")
DISTANCE_SUFFIX = "_outliers"

QuantileMethod = Callable[
    [DataFrame, Sequence[str], Sequence[float]], dict[str, Quantiles]
]


@dataclass(frozen=True)
class IqrBounds:
    """The quartiles and outlier bounds of a column; all None if the column had no values."""

    column: str
    q1: float | None
    q3: float | None
    lower_bound: float | None
    upper_bound: float | None

    @classmethod
    def around(
        cls, column: str, q1: float | None, q3: float | None, k: float
    ) -> IqrBounds:
        """Create bounds ``k`` IQRs below ``q1`` and above ``q3``."""
        if q1 is None or q3 is None:
            return cls(column, None, None, None, None)
        margin = k * (q3 - q1)
        return cls(column, q1, q3, q1 - margin, q3 + margin)

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> IqrBounds:
        """Deserialize bounds from a dict."""
        return cls(**data)

    def inside(self) -> str:
        """Return a SQL predicate matching values strictly between the bounds. Missing values never match."""
        quoted_column = quote(self.column)
        return f"{quoted_column} > {double(self.lower_bound)} AND {quoted_column} < {double(self.upper_bound)}"

    def excess(self, side: str) -> str:
        """Return SQL for the distance beyond one bound: negative within it, null if the value or bound is missing."""
        if side not in SIDES:
            raise ValueError(f"the side must be one of {SIDES}, not {side!r}")
        value_expr = as_double(self.column)
        if side == "upper":
            return f"({value_expr} - {double(self.upper_bound)})"
        return f"({double(self.lower_bound)} - {value_expr})"

    def distance(self, side: str) -> str:
        """Return ``excess`` clamped to zero for values within the bound."""
        return f"if({self.excess(side)} < 0, 0D, {self.excess(side)})"

    def as_constants(self) -> dict[str, str]:
        """Return the quartiles and bounds as SQL literals, keyed by report column name."""
        return {
            name: double(getattr(self, name))
            for name in ("q1", "q3", "lower_bound", "upper_bound")
        }


def _default_outlier_columns(df: DataFrame) -> list[str]:
    return [name for name in numeric_columns(df) if not name.endswith(DISTANCE_SUFFIX)]


def fit_iqr_bounds(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    k: float = IQR_MULTIPLIER,
    quantiles: QuantileMethod = column_quantiles,
) -> list[IqrBounds]:
    """Fit bounds for each column independently, in shared passes. Defaults to all numeric non-distance columns."""
    quartiles_by_column = quantiles(
        df, _default_outlier_columns(df) if columns is None else columns, [0.25, 0.75]
    )
    return [
        IqrBounds.around(column, *quartiles.values, k)
        for column, quartiles in quartiles_by_column.items()
    ]


def fit_iqr_bounds_sequentially(
    df: DataFrame,
    columns: Sequence[str],
    k: float = IQR_MULTIPLIER,
    quantiles: QuantileMethod = column_quantiles,
) -> list[IqrBounds]:
    """Fit bounds for each column in order, using only rows within the bounds of the preceding columns."""
    column_bounds: list[IqrBounds] = []
    for column in columns:
        column_bounds += fit_iqr_bounds(
            df.filter(within_bounds_condition(column_bounds)), [column], k, quantiles
        )
    return column_bounds


def within_bounds_condition(column_bounds: Sequence[IqrBounds]) -> str:
    """Return a SQL predicate matching rows strictly within all the bounds."""
    return all_of(bounds.inside() for bounds in column_bounds)


def remove_outliers(
    df: DataFrame, columns: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Keep the rows strictly within the bounds, one column at a time, and drop the distance columns.

    Column order matters. A row is removed if its value is missing or equal to a bound, so a column
    whose quartiles are equal removes every row.
    """
    return drop_by_suffix(
        df.filter(within_bounds_condition(fit_iqr_bounds_sequentially(df, columns, k))),
        DISTANCE_SUFFIX,
    )


def add_outlier_distances(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    sides: Sequence[str] = SIDES,
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Add ``<column>_<side>_outliers``: each value's distance beyond that bound, or 0 if within it."""
    column_bounds = fit_iqr_bounds(df, columns, k)
    distance_exprs = {
        f"{bounds.column}_{side}{DISTANCE_SUFFIX}": bounds.distance(side)
        for side in sides
        for bounds in column_bounds
    }
    return df.withColumns(to_column_map(distance_exprs))


def flag_outliers(df: DataFrame, bounds: IqrBounds) -> DataFrame:
    """Return only the rows strictly outside the bounds, with ``side`` and ``distance`` columns added."""
    upper_excess = bounds.excess("upper")
    lower_excess = bounds.excess("lower")
    outliers_df = df.filter(f"{upper_excess} > 0 OR {lower_excess} > 0")
    side_expr = f"if({upper_excess} > 0, 'upper', 'lower')"
    return outliers_df.selectExpr(
        "*",
        f"{side_expr} AS side",
        f"greatest({upper_excess}, {lower_excess}) AS distance",
    )


def iqr_bounds_report(df: DataFrame, column_bounds: Sequence[IqrBounds]) -> DataFrame:
    """Return one row per column with its bounds and the number of values strictly below and above them."""
    row_exprs = [
        struct_of(
            column_name=literal(bounds.column),
            **bounds.as_constants(),
            num_below=f"count_if({bounds.excess('lower')} > 0)",
            num_above=f"count_if({bounds.excess('upper')} > 0)",
        )
        for bounds in column_bounds
    ]
    return aggregate_to_rows(df, row_exprs)


def outlier_removal_report(
    df: DataFrame, sequential_bounds: Sequence[IqrBounds]
) -> DataFrame:
    """Return one row per outlier removal pass with its bounds and the row counts before and after it."""
    row_exprs = [
        struct_of(
            pass_no=str(pass_index + 1),
            column_name=literal(bounds.column),
            rows_in=f"count_if({within_bounds_condition(sequential_bounds[:pass_index])})",
            **bounds.as_constants(),
            rows_kept=f"count_if({within_bounds_condition(sequential_bounds[:pass_index + 1])})",
        )
        for pass_index, bounds in enumerate(sequential_bounds)
    ]
    return aggregate_to_rows(df, row_exprs)


def outlier_summary(
    df: DataFrame, columns: Sequence[str] | None = None, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return descriptive statistics of the outliers' distances beyond the bound, for each column and side."""
    distance_exprs = [
        f"if({bounds.excess(side)} > 0, {bounds.excess(side)}, NULL) AS {quote(f'{side} {bounds.column}')}"
        for bounds in fit_iqr_bounds(df, columns, k)
        for side in SIDES
    ]
    stats_df = describe(df.selectExpr(*distance_exprs)).withColumnRenamed(
        "num_values", "num_outliers"
    )
    side_and_name = "split(column_name, ' ', 2)"
    return stats_df.selectExpr(
        f"{side_and_name}[1] AS column_name",
        f"{side_and_name}[0] AS side",
        *stats_df.columns[1:],
    )
