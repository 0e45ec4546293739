"""Approximate aggregations with known error bounds, based on fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.functions.missing import as_double, is_not_missing
from tablewright.functions.sql import (
    array_of,
    double,
    is_in,
    literal,
    aliased_columns,
    quote,
    quote_all,
    struct_of,
)
from tablewright.operators.columns import data_columns, get_fields, select_columns
from tablewright.operators.filters import filter_not_null
from tablewright.operators.grouping import aggregate_to_rows
from tablewright.operators.quantiles import QUARTILES, Quantiles, select_group_values
from tablewright.workspace import create_constant_table

# A KLL sketch (Karnin, Lang and Liberty, 2016) of size k has a rank standard error of about 1 / k.
# Sketches are sized so that the requested rank error equals this many standard errors.
STANDARD_ERRORS = 8

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14

_NUM_VALUES = "kll_sketch_get_n_double(sketch)"


def _kll_sketch_expr(value_expr: str, rank_error: float) -> str:
    return f"kll_sketch_agg_double({value_expr}, {math.ceil(STANDARD_ERRORS / rank_error)})"


def _column_sketches(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    row_exprs = (
        struct_of(
            column_name=literal(name),
            sketch=_kll_sketch_expr(as_double(name), rank_error),
        )
        for name in columns
    )
    return aggregate_to_rows(df, row_exprs)


def _approx_quantile_expr(probability: float) -> str:
    return f"if({_NUM_VALUES} > 0, kll_sketch_get_quantile_double(sketch, {double(probability)}), NULL)"


def _five_number_summary(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each sketch's count and five-number summary. The count, minimum and maximum are exact."""
    quantile_exprs = {
        name: _approx_quantile_expr(p)
        for name, p in {"min_value": 0, **QUARTILES, "max_value": 1}.items()
    }
    return sketches_df.select(
        *quote_all(keys), *aliased_columns(num_values=_NUM_VALUES, **quantile_exprs)
    )


def approx_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> dict[str, Quantiles]:
    """Approximate ``column_quantiles`` in a single pass, with a normalised rank error of at most ``rank_error``."""
    estimates = array_of(map(_approx_quantile_expr, probabilities))
    quantiles_df = _column_sketches(df, columns, rank_error).selectExpr(
        "column_name", _NUM_VALUES, estimates
    )
    return {
        name: Quantiles(num_values, values)
        for name, num_values, values in quantiles_df.collect()
    }


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute each column's exact count, minimum and maximum and its approximate quartiles in a single pass."""
    return _five_number_summary(
        _column_sketches(df, columns, rank_error), ["column_name"]
    )


def approx_group_quartiles(
    df: DataFrame, keys: Sequence[str], column: str, rank_error: float = 0.01
) -> DataFrame:
    """Compute each group's exact count, minimum and maximum and its approximate quartiles in a single pass."""
    grouped = select_group_values(df, keys, column).groupBy(*quote_all(keys))
    return _five_number_summary(
        grouped.agg(*aliased_columns(sketch=_kll_sketch_expr("value", rank_error))),
        keys,
    )


def approx_level_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact ``num_values`` and its HyperLogLog distinct count, ``estimated_levels``."""
    row_exprs = []
    for field in get_fields(df, data_columns(df)):
        # Hash first so the sketch supports every data type and counts empty strings, which it would otherwise skip.
        hash_expr = f"if({is_not_missing(field)}, xxhash64({quote(field.name)}), NULL)"
        row_exprs.append(
            struct_of(
                column_name=literal(field.name),
                num_values=f"count_if({is_not_missing(field)})",
                estimated_levels=f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {HLL_PRECISION_BITS}))",
            )
        )
    return aggregate_to_rows(df, row_exprs)


def frequent_keys(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Find the keys that account for at least ``min_fraction`` of the rows with a non-null key.

    A Misra-Gries summary yields at most ``2 / min_fraction`` candidates, with no false negatives.
    A second scan counts only those candidates, so the other keys are never shuffled. The result
    contains the key, its ``num_rows`` and ``total_rows``, the number of rows with a non-null key.
    """
    keys_df = select_columns(filter_not_null(df, [key]), [key]).toDF("value")
    candidates = keys_df.freqItems(["value"], support=min_fraction / 2).first()[0]
    counts = (
        keys_df.groupBy(
            *aliased_columns(candidate=f"if({is_in('value', candidates)}, value, NULL)")
        )
        .count()
        .collect()
    )
    total = sum(count for _, count in counts)
    heavy_hitters = [
        (value, count, total)
        for value, count in counts
        if value is not None and count / total >= min_fraction
    ]
    schema = f"{quote(key)} {df.schema[key].dataType.simpleString()}, num_rows bigint, total_rows bigint"
    return create_constant_table(df.sparkSession, heavy_hitters, schema)
