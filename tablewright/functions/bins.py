"""Bin edge computation and binning expressions.

Values are compared directly against the edges. Dividing by the bin width instead would assign values
that lie exactly on an edge to the wrong bin.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from tablewright.functions.sql import double, literal

# For left-closed bins, a constant column's range is padded by 0.5 on each side. Right-closed bins use
# a 0.1% margin, both to pad a constant column's range and to include the minimum in the first bin.
CONSTANT_RANGE_MARGIN = 0.5
RELATIVE_MARGIN = 0.001


def _equal_width_edges(low: float, high: float, bins: int) -> list[float]:
    if bins < 1:
        raise ValueError("at least one bin is needed")
    width = (high - low) / bins
    return [low + index * width for index in range(bins)] + [high]


def left_closed_edges(low: float, high: float, bins: int) -> list[float]:
    """Return the edges of equal-width bins ``[lower, upper)``. The last bin also includes ``high``."""
    if low == high:
        return _equal_width_edges(
            low - CONSTANT_RANGE_MARGIN, high + CONSTANT_RANGE_MARGIN, bins
        )
    return _equal_width_edges(low, high, bins)


def right_closed_edges(low: float, high: float, bins: int) -> list[float]:
    """Return the edges of equal-width bins ``(lower, upper]``. The first bin starts just below ``low``."""
    if low == high:
        margin = RELATIVE_MARGIN * (abs(low) or 1.0)
        return _equal_width_edges(low - margin, high + margin, bins)
    return [
        low - (high - low) * RELATIVE_MARGIN,
        *_equal_width_edges(low, high, bins)[1:],
    ]


def bin_index(value: str, edges: str, bins: int, right_closed: bool = False) -> str:
    """Build a binary search over the array expression ``edges`` that returns the value's zero-based bin index."""
    comparison_op = ">" if right_closed else ">="

    def build_search(first: int, last: int) -> str:
        if first == last:
            return str(first)
        mid = (first + last + 1) // 2
        return f"if({value} {comparison_op} {edges}[{mid}], {build_search(mid, last)}, {build_search(first, mid - 1)})"

    return build_search(0, bins - 1)


def interval_label(value: str, edges: Sequence[float]) -> str:
    """Label the value with its right-closed interval, such as ``(0, 2]``, or null if it is out of range."""
    intervals = list(pairwise(edges))
    if not intervals or any(lower >= upper for lower, upper in intervals):
        raise ValueError(f"edges must be two or more rising numbers, not {list(edges)}")
    branches = (
        f"WHEN {value} > {double(lower)} AND {value} <= {double(upper)} THEN {literal(f'({lower}, {upper}]')}"
        for lower, upper in intervals
    )
    return f"CASE {' '.join(branches)} END"
