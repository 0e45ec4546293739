"""Min-max and standard scaling of numeric columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import as_double
from tablewright.functions.sql import array_of, to_column_map, double


@dataclass(frozen=True)
class Scaler:
    """Scales each column to ``(value - offset) / span``. A column with no values at fit time becomes null."""

    offsets: dict[str, float | None]
    spans: dict[str, float]

    @classmethod
    def from_dict(cls, fields: dict[str, Any]) -> Scaler:
        """Deserialise a saved scaler."""
        return cls(**fields)

    @classmethod
    def identity(cls, columns: Sequence[str]) -> Scaler:
        """Create a scaler that leaves the columns in their original units."""
        return cls(dict.fromkeys(columns, 0.0), dict.fromkeys(columns, 1.0))

    def scaled(self, column: str) -> str:
        """Return the SQL expression that scales a column. Values are not clipped, and missing values stay missing."""
        return f"(({as_double(column)} - {double(self.offsets[column])}) / {double(self.spans[column])})"

    def unscaled(self, column: str, value: float) -> float:
        """Convert a scaled value back to the column's original units."""
        return self.offsets[column] + self.spans[column] * value

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return df.withColumns(
            to_column_map({column: self.scaled(column) for column in self.offsets})
        )


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps each column's minimum to 0 and its maximum to 1."""
    return _fit_scaler(df, columns, _min_max_parameters)


def fit_standard(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that standardises each column to mean 0 and population standard deviation 1."""
    return _fit_scaler(df, columns, standard_parameters)


def standard_parameters(value: str) -> str:
    """Return the aggregate expression that computes ``[offset, span]`` for standardising a value."""
    return _scaling_parameters_expr(value, f"avg({value})", f"stddev_pop({value})")


def _min_max_parameters(value: str) -> str:
    return _scaling_parameters_expr(
        value, f"min({value})", f"max({value}) - min({value})"
    )


def _scaling_parameters_expr(value: str, offset: str, span: str) -> str:
    """Build the ``[offset, span]`` expression. A constant column gets a span of 1 and is shifted to exactly 0."""
    return f"if(min({value}) < max({value}) AND {span} > 0, array({offset}, {span}), array(min({value}), 1D))"


def _fit_scaler(
    df: DataFrame, columns: Sequence[str], build_params_expr: Callable[[str], str]
) -> Scaler:
    params = df.agg(
        F.expr(array_of(build_params_expr(as_double(column)) for column in columns))
    ).first()[0]
    return Scaler(
        offsets={column: offset for column, (offset, _) in zip(columns, params)},
        spans={column: span for column, (_, span) in zip(columns, params)},
    )
