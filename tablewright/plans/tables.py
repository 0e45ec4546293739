"""Clean any Parquet or CSV table using configurable rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.concurrency import run_concurrently
from tablewright.functions.missing import is_not_missing
from tablewright.functions.sql import array_of, literal, quote, struct_of
from tablewright.operators import missing
from tablewright.operators.columns import (
    data_columns,
    get_fields,
    is_numeric,
    nan_to_null,
    set_row_key,
)
from tablewright.operators.outliers import (
    IQR_MULTIPLIER,
    fit_iqr_bounds_sequentially,
    within_bounds_condition,
)
from tablewright.plans.customers.prepare import CUSTOMER_KEY
from tablewright.plans.flowers import FLOWER_KEY
from tablewright.sources.catalog import CUSTOMERS, FLOWERS, table_path
from tablewright.sources.csv import scan_csv
from tablewright.sources.outputs import Outputs

# Arguments to ``prepare_table`` for the two routinely cleaned tables.
DEFAULT_CLEANING_RULES = {
    FLOWERS: {
        "key": FLOWER_KEY,
        "drop": ["sepal_length"],
        "fill": {"petal_length": "mean", "species": "most_frequent"},
    },
    CUSTOMERS: {
        "key": CUSTOMER_KEY,
        "column_share": 0.6,
        "row_share": 0.5,
        "outliers": ["annual_income", "age"],
        "k": 2.0,
        "fill": {"spending_score": "median", "gender": "constant"},
    },
}

_READERS = {"parquet": lambda spark, path: spark.read.parquet(path), "csv": scan_csv}
_CELLS_SCHEMA = "array<struct<column_name: string, number_value: double, text_value: string, was_filled: boolean>>"


def prepare_table(
    spark: SparkSession,
    source: str,
    key: str,
    output_dir: str | None = None,
    source_format: str = "parquet",
    name: str = "cleaned",
    drop: Sequence[str] = (),
    column_share: float = missing.MIN_COLUMN_NON_NULL_FRACTION,
    row_share: float = missing.MIN_ROW_NON_NULL_FRACTION,
    outliers: Sequence[str] = (),
    k: float = IQR_MULTIPLIER,
    fill: Mapping[str, str] | None = None,
) -> DataFrame:
    """Drop the specified columns, sparse columns, sparse rows and outliers, then impute missing values.

    ``fill`` maps columns to an imputation strategy: mean, median, most_frequent or constant. Later steps
    skip dropped columns, but a column that is not in the source raises an error. Writes the cleaned
    table as ``name`` and returns it in long format, one row per cell, with a ``was_filled`` flag.
    """
    if source_format not in _READERS:
        raise ValueError(
            f"the source format must be one of {list(_READERS)}, not {source_format!r}"
        )
    fill = dict(fill or {})
    missing.validate_strategies(fill.values())
    source_df = set_row_key(nan_to_null(_READERS[source_format](spark, source)), key)
    get_fields(source_df, [*outliers, *fill])

    dense_df = missing.data_prep(source_df, drop, column_share, row_share)
    filtered_df = dense_df.filter(
        within_bounds_condition(
            fit_iqr_bounds_sequentially(
                dense_df,
                [column for column in outliers if column in dense_df.columns],
                k,
            )
        )
    )
    columns_by_strategy = {
        strategy: [
            column for column in filtered_df.columns if fill.get(column) == strategy
        ]
        for strategy in fill.values()
    }
    imputer = missing.fit_imputer(filtered_df, columns_by_strategy)
    Outputs(spark, output_dir).deliver(name, imputer.transform(filtered_df))

    cells_expr = array_of(
        struct_of(
            column_name=literal(field.name),
            number_value=f"double({imputer.filled(field) if is_numeric(field) else 'NULL'})",
            text_value=f"string({'NULL' if is_numeric(field) else imputer.filled(field)})",
            was_filled=f"NOT {is_not_missing(field)} AND {imputer.filled(field)} IS NOT NULL",
        )
        for field in get_fields(filtered_df, data_columns(filtered_df))
    )
    return filtered_df.selectExpr(
        f"{literal(name)} AS table_name",
        f"{quote(key)} AS row_key",
        f"inline(CAST({cells_expr} AS {_CELLS_SCHEMA}))",
    )


def prepare_flowers_and_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the flowers and customers tables with their default rules and write each under its own name."""
    tasks = (
        partial(
            prepare_table,
            spark,
            table_path(data_dir, name),
            output_dir=output_dir,
            name=name,
            **rules,
        )
        for name, rules in DEFAULT_CLEANING_RULES.items()
    )
    flowers_df, customers_df = run_concurrently(spark, *tasks)
    return flowers_df.unionByName(customers_df)
