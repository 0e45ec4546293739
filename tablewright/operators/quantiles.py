"""Exact quantiles for any number of columns or groups, of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module finds the
target ranks by iterative histogram refinement instead:

1. Values are counted in narrow ranges. The cumulative counts show which range contains each
   target rank; that range is the rank's *bracket*.
2. A bracket is resolved once its count, min and max determine the values at the rank and the next
   rank. For unresolved brackets, only the values inside them are counted again, in much finer ranges.
3. Once every unresolved bracket is small enough, its values are sorted directly.

A double has 53 significant bits, and the passes resolve 9, 22 and 22 of them. Three passes are
therefore enough at any size, and columns of small integers need only one. The number of ranges per
group is bounded by the floating-point format, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tablewright.functions.missing import as_double
from tablewright.functions.sql import (
    array_of,
    double,
    aliased_columns,
    quote,
    quote_all,
)
from tablewright.operators.columns import unpivot_numeric_columns
from tablewright.operators.filters import filter_not_null
from tablewright.operators.joins import join_group_stats
from tablewright.workspace import pin

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# The first pass groups values by their leading bits and, up to this magnitude, by their integer part.
FIRST_PASS_BITS = 9
SMALL_INTEGER_LIMIT = 4096

# Later passes split each bracket into this many ranges, unless all brackets are small enough to sort.
RANGES_PER_BRACKET = 2**22
MAX_SORTED_VALUES = 100_000

_RANGE_STATISTICS = {"_size": "count(*)", "_low": "min(value)", "_high": "max(value)"}
_UNBOUNDED_WINDOW_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_BRACKET_COLUMNS = ("probability", "num_values", "_rank", "_beyond")
_QUANTILE_POSITION = "(num_values - 1) * probability"


class Quantiles(NamedTuple):
    """A column's non-missing value count and its quantiles, which are None if it has no values."""

    num_values: int
    values: list[float | None]


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles of each column, interpolated linearly at position ``(n - 1) * p``.

    All columns share each pass, and later passes read only the unresolved brackets.
    """
    keys = ["column_index"]
    brackets_df = _initial_brackets(
        unpivot_numeric_columns(df, columns), keys, probabilities
    )
    counts, quantile_values = {}, {}
    while True:
        rows = brackets_df.collect()
        for row in rows:
            counts[row.column_index] = row.num_values
            quantile_values[row.column_index, row.probability] = row.quantile_value
        unresolved_rows = [row for row in rows if row.quantile_value is None]
        if not unresolved_rows:
            break
        candidates_df = df.filter(
            " OR ".join(
                _bracket_condition(columns[row.column_index], row)
                for row in unresolved_rows
            )
        )
        brackets_df = _refine_brackets(
            unpivot_numeric_columns(
                candidates_df,
                columns,
                only={row.column_index for row in unresolved_rows},
            ),
            keys,
            brackets_df,
        )
    return {
        name: Quantiles(
            counts.get(index, 0),
            [quantile_values.get((index, p)) for p in probabilities],
        )
        for index, name in enumerate(columns)
    }


def _bracket_condition(column: str, bracket: Row) -> str:
    """Return a SQL predicate for the bracket that can be pushed down to the file scan."""
    return f"(double({quote(column)}) BETWEEN {double(bracket['_low'])} AND {double(bracket['_high'])})"


def select_group_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Select the keys and the column as a double named ``value``, dropping rows where any of them is missing."""
    return filter_not_null(df, [*keys, column]).selectExpr(
        *quote_all(keys), f"{as_double(column)} AS value"
    )


def group_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute exact quantiles per group, returning the keys, ``probability``, ``num_values`` and ``quantile_value``.

    The input is read up to three times, so materialize it first if it is expensive to compute.
    """
    values_df = select_group_values(df, keys, column)
    pass_dfs = [_initial_brackets(values_df, keys, probabilities)]
    while not pass_dfs[-1].filter("quantile_value IS NULL").isEmpty():
        pass_dfs.append(_refine_brackets(values_df, keys, pass_dfs[-1]))
    result_dfs = (
        pass_df.selectExpr(
            *quote_all(keys), "probability", "num_values", "quantile_value"
        )
        for pass_df in pass_dfs
    )
    return reduce(DataFrame.unionByName, result_dfs).filter(
        "quantile_value IS NOT NULL"
    )


def group_quartiles(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``q1``, ``median_value`` and ``q3`` of a column, with one row per group."""
    pivot_exprs = {
        name: f"max(if(probability = {double(p)}, quantile_value, NULL))"
        for name, p in QUARTILES.items()
    }
    return (
        group_quantiles(df, keys, column, list(QUARTILES.values()))
        .groupBy(*quote_all(keys))
        .agg(*aliased_columns(**pivot_exprs))
    )


def _initial_brackets(
    values_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(
            f"probabilities must lie between 0 and 1, not {list(probabilities)}"
        )
    quoted_keys = quote_all(keys)
    integer_part = (
        f"floor(least(greatest(value, -{SMALL_INTEGER_LIMIT}), {SMALL_INTEGER_LIMIT}))"
    )
    grouped = values_df.groupBy(
        *quoted_keys,
        *aliased_columns(
            _leading=_round_to_significant_bits("value"), _whole=integer_part
        ),
    )
    cumulative_df = grouped.agg(*aliased_columns(**_RANGE_STATISTICS)).selectExpr(
        "*",
        *_range_window_exprs(quoted_keys),
        f"sum(_size) OVER ({_range_window_spec(quoted_keys)} {_UNBOUNDED_WINDOW_FRAME}) AS num_values",
    )
    exploded_df = cumulative_df.selectExpr(
        "*",
        f"explode({array_of(map(double, sorted(set(probabilities))))}) AS probability",
    )
    return pin(
        _select_ranges_containing_rank(
            exploded_df, quoted_keys, rank=f"floor({_QUANTILE_POSITION})", beyond="NULL"
        )
    )


def _refine_brackets(
    values_df: DataFrame, keys: Sequence[str], brackets_df: DataFrame
) -> DataFrame:
    """Run one more pass over the unresolved brackets, either resolving or narrowing each one."""
    quoted_keys = quote_all(keys)
    unresolved_df = brackets_df.filter("quantile_value IS NULL")
    bounds_df = unresolved_df.selectExpr(
        *quoted_keys,
        "probability",
        "num_values",
        "_offset AS _rank",
        "_next AS _beyond",
        "_low AS _from",
        "_high AS _to",
    )
    in_bracket_df = join_group_stats(values_df, bounds_df, keys).filter(
        "value >= _from AND value <= _to"
    )
    all_small = unresolved_df.filter(f"_size > {MAX_SORTED_VALUES}").isEmpty()
    return pin(
        (
            _resolve_brackets_by_sorting(in_bracket_df, quoted_keys)
            if all_small
            else _subdivide_brackets(in_bracket_df, quoted_keys)
        ),
        like=brackets_df,
    )


def _resolve_brackets_by_sorting(
    in_bracket_df: DataFrame, quoted_keys: Sequence[str]
) -> DataFrame:
    sorted_values_df = in_bracket_df.groupBy(*quoted_keys, *_BRACKET_COLUMNS).agg(
        *aliased_columns(_sorted="sort_array(collect_list(value))")
    )
    quantile_expr = _interpolate(
        "_sorted[int(_rank)]", "coalesce(get(_sorted, int(_rank) + 1), _beyond)"
    )
    return sorted_values_df.selectExpr(
        *quoted_keys, "probability", "num_values", f"{quantile_expr} AS quantile_value"
    )


def _subdivide_brackets(
    in_bracket_df: DataFrame, quoted_keys: Sequence[str]
) -> DataFrame:
    # Each endpoint gets its own range, so a bracket shrinks even when an endpoint is infinite.
    range_index_expr = f"""CASE value WHEN _from THEN -1 WHEN _to THEN {RANGES_PER_BRACKET + 1}
                ELSE floor((value - _from) / (_to - _from) * {RANGES_PER_BRACKET}) END"""
    ranges_df = in_bracket_df.groupBy(
        *quoted_keys, *_BRACKET_COLUMNS, *aliased_columns(_range=range_index_expr)
    ).agg(*aliased_columns(**_RANGE_STATISTICS))
    cumulative_df = ranges_df.selectExpr(
        "*", *_range_window_exprs([*quoted_keys, "probability"])
    )
    return _select_ranges_containing_rank(
        cumulative_df, quoted_keys, rank="_rank", beyond="_beyond"
    )


def _interpolate(lower_value: str, upper_value: str) -> str:
    fraction = f"({_QUANTILE_POSITION} - floor({_QUANTILE_POSITION}))"
    interpolated = f"{lower_value} + ({upper_value} - {lower_value}) * {fraction}"
    return f"if({fraction} = 0 OR {lower_value} = {upper_value}, {lower_value}, {interpolated})"


def _round_to_significant_bits(value: str) -> str:
    """Round to ``FIRST_PASS_BITS`` significant bits using Veltkamp splitting, which preserves order."""
    clamped = f"least(greatest({value}, -1e290D), 1e290D)"
    scaled = f"({clamped} * {double(2.0 ** (53 - FIRST_PASS_BITS) + 1)})"
    return f"{scaled} - ({scaled} - {clamped})"


def _range_window_spec(partition_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY _low"


def _range_window_exprs(partition_by: Sequence[str]) -> list[str]:
    """Return window expressions for the number of values before each range and the first value after it."""
    return [
        f"sum(_size) OVER ({_range_window_spec(partition_by)} ROWS UNBOUNDED PRECEDING) - _size AS _before",
        f"lead(_low) OVER ({_range_window_spec(partition_by)}) AS _following",
    ]


def _select_ranges_containing_rank(
    ranges_df: DataFrame, quoted_keys: Sequence[str], rank: str, beyond: str
) -> DataFrame:
    """Return the ranges containing their target rank as brackets; ``quantile_value`` is null if unresolved.

    ``_offset`` is the rank within the bracket, and ``_next`` is the smallest value above the bracket.
    """
    brackets_df = ranges_df.filter(
        f"{rank} >= _before AND {rank} < _before + _size"
    ).selectExpr(
        *quoted_keys,
        "probability",
        "num_values",
        *_RANGE_STATISTICS,
        f"{rank} - _before AS _offset",
        f"coalesce(_following, {beyond}) AS _next",
    )
    lower_value = "CASE WHEN _offset = 0 OR _low = _high THEN _low WHEN _offset = _size - 1 THEN _high END"
    upper_value = "CASE WHEN _offset = _size - 1 THEN _next WHEN _offset = _size - 2 OR _low = _high THEN _high END"
    return brackets_df.selectExpr(
        "*", f"{_interpolate(lower_value, upper_value)} AS quantile_value"
    )
