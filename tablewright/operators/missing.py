"""Drop sparse columns and rows, and impute the remaining missing values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from tablewright.concurrency import run_concurrently
from tablewright.functions.missing import as_double, count_non_missing, value_of
from tablewright.functions.sql import to_column_map, literal, aliased_columns, quote_all
from tablewright.operators.columns import (
    data_columns,
    get_fields,
    is_numeric,
    nan_to_null,
    remove_columns,
    select_columns,
)
from tablewright.operators.quantiles import column_quantiles

# Default minimum fraction of non-missing values required to keep a column or a row.
MIN_COLUMN_NON_NULL_FRACTION = 0.5
MIN_ROW_NON_NULL_FRACTION = 0.75

# Fill values for the constant strategy.
NUMERIC_FILL_VALUE = 0
STRING_FILL_VALUE = "missing_value"


def min_non_null_count(min_fraction: float, total: int) -> int:
    """Return ``min_fraction`` of ``total`` as a count, rounding half to even."""
    if not 0 <= min_fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {min_fraction}")
    return round(min_fraction * total)


def with_missing_counts(df: DataFrame) -> DataFrame:
    """Add each row's ``num_cols_missing`` and ``percent_cols_missing``."""
    fields = get_fields(df, data_columns(df))
    counted_df = df.selectExpr(
        "*", f"{len(fields)} - {count_non_missing(fields)} AS num_cols_missing"
    )
    return counted_df.selectExpr(
        "*",
        f"try_divide(100D * num_cols_missing, {len(fields)}) AS percent_cols_missing",
    )


def find_sparse_columns(
    df: DataFrame, min_fraction: float = MIN_COLUMN_NON_NULL_FRACTION
) -> list[str]:
    """Return the columns that are populated in less than ``min_fraction`` of the rows."""
    fields = get_fields(df, data_columns(df))
    num_rows, *counts = df.selectExpr(
        "count(*)", *(f"count({value_of(field)})" for field in fields)
    ).first()
    min_count = min_non_null_count(min_fraction, num_rows)
    return [field.name for field, count in zip(fields, counts) if count < min_count]


def dense_row_condition(
    fields: Sequence[StructField], min_fraction: float = MIN_ROW_NON_NULL_FRACTION
) -> str:
    """Return a SQL predicate matching rows with at least ``min_fraction`` of the columns populated."""
    return f"{count_non_missing(fields)} >= {min_non_null_count(min_fraction, len(fields))}"


def drop_sparse_columns(
    df: DataFrame, min_fraction: float = MIN_COLUMN_NON_NULL_FRACTION
) -> DataFrame:
    """Keep the columns that are populated in at least ``min_fraction`` of the rows."""
    return df.drop(*find_sparse_columns(df, min_fraction))


def drop_sparse_rows(
    df: DataFrame, min_fraction: float = MIN_ROW_NON_NULL_FRACTION
) -> DataFrame:
    """Keep the rows with at least ``min_fraction`` of the columns populated."""
    return df.filter(
        dense_row_condition(get_fields(df, data_columns(df)), min_fraction)
    )


def handle_missing_values(
    df: DataFrame,
    min_column_fraction: float = MIN_COLUMN_NON_NULL_FRACTION,
    min_row_fraction: float = MIN_ROW_NON_NULL_FRACTION,
) -> DataFrame:
    """Drop sparse columns, then drop rows that are sparse in the remaining columns."""
    return drop_sparse_rows(
        drop_sparse_columns(df, min_column_fraction), min_row_fraction
    )


def data_prep(
    df: DataFrame,
    remove: Sequence[str] = (),
    min_column_fraction: float = MIN_COLUMN_NON_NULL_FRACTION,
    min_row_fraction: float = MIN_ROW_NON_NULL_FRACTION,
) -> DataFrame:
    """Drop the columns in ``remove``, which must exist, then drop sparse columns and rows."""
    return handle_missing_values(
        remove_columns(df, remove), min_column_fraction, min_row_fraction
    )


@dataclass(frozen=True)
class Imputer:
    """A fitted imputer with one fill value per column, or None if the column had no values to fit on.

    Columns imputed with a mean or median are listed in ``as_doubles``, since either may be fractional.
    """

    fill_values: dict[str, Any]
    as_doubles: Sequence[str] = ()

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Imputer:
        """Deserialize an imputer from a dict."""
        return cls(**data)

    def filled(self, field: StructField) -> str:
        """Return a SQL expression for the column, with missing values imputed if it has a fill value."""
        cast_to_double = field.name in self.as_doubles
        value_expr = as_double(field.name) if cast_to_double else value_of(field)
        data_type = "double" if cast_to_double else field.dataType.simpleString()
        fill_value = self.fill_values.get(field.name)
        return (
            value_expr
            if fill_value is None
            else f"coalesce({value_expr}, CAST({literal(fill_value)} AS {data_type}))"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values, leaving existing values unchanged."""
        fill_exprs = {
            field.name: self.filled(field) for field in get_fields(df, self.fill_values)
        }
        return df.withColumns(to_column_map(fill_exprs))


def _mean_fill_values(df: DataFrame, columns: Sequence[str]) -> list[Any]:
    return list(df.selectExpr(*(f"avg({as_double(name)})" for name in columns)).first())


def _median_fill_values(df: DataFrame, columns: Sequence[str]) -> list[Any]:
    return [
        quantiles.values[0]
        for quantiles in column_quantiles(df, columns, [0.5]).values()
    ]


def _mode_fill_values(df: DataFrame, columns: Sequence[str]) -> list[Any]:
    """Return the mode of each column, choosing the smallest value on ties.

    Spark's ``mode`` holds all distinct values in one task; grouping sets distribute them across the
    cluster and still need only one scan for all columns.
    """
    quoted_columns = quote_all(columns)
    values_df = nan_to_null(select_columns(df, columns))
    counts_df = values_df.groupingSets(
        [[name] for name in quoted_columns], *quoted_columns
    ).agg(*aliased_columns(_count="count(*)"))
    mode_exprs = [
        f"min_by({name}, struct(-_count, {name})) FILTER (WHERE {name} IS NOT NULL)"
        for name in quoted_columns
    ]
    return list(counts_df.selectExpr(*mode_exprs).first())


def _constant_fill_values(df: DataFrame, columns: Sequence[str]) -> list[Any]:
    fields = get_fields(df, columns)
    unsupported_columns = [
        field.name
        for field in fields
        if not (is_numeric(field) or isinstance(field.dataType, StringType))
    ]
    if unsupported_columns:
        raise TypeError(
            f"only numbers and text have a default constant; give an Imputer values for {unsupported_columns}"
        )
    return [
        NUMERIC_FILL_VALUE if is_numeric(field) else STRING_FILL_VALUE
        for field in fields
    ]


_STRATEGIES = {
    "mean": _mean_fill_values,
    "median": _median_fill_values,
    "most_frequent": _mode_fill_values,
    "constant": _constant_fill_values,
}


def validate_strategies(strategies: Iterable[str]) -> None:
    """Raise ``ValueError`` if any name is not a supported imputation strategy."""
    unknown = set(strategies) - set(_STRATEGIES)
    if unknown:
        raise ValueError(
            f"unknown strategies {sorted(unknown)}; choose from {list(_STRATEGIES)}"
        )


def fit_imputer(
    df: DataFrame, columns_by_strategy: Mapping[str, Sequence[str]]
) -> Imputer:
    """Fit an imputer. The strategies are ``mean``, ``median``, ``most_frequent`` and ``constant``."""
    validate_strategies(columns_by_strategy)
    active_strategies = {
        strategy: columns
        for strategy, columns in columns_by_strategy.items()
        if columns
    }
    fit_tasks = [
        partial(_STRATEGIES[strategy], df, columns)
        for strategy, columns in active_strategies.items()
    ]
    fill_values = {}
    for columns, values in zip(
        active_strategies.values(), run_concurrently(df.sparkSession, *fit_tasks)
    ):
        fill_values.update(zip(columns, values, strict=True))
    return Imputer(
        fill_values,
        as_doubles=[
            *active_strategies.get("mean", ()),
            *active_strategies.get("median", ()),
        ],
    )


def impute(df: DataFrame, strategy: str, columns: Sequence[str]) -> DataFrame:
    """Impute missing values in the columns, using fill values fitted on the same table."""
    return fit_imputer(df, {strategy: columns}).transform(df)
