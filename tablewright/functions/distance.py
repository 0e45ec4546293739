"""Expressions for distances between a point and cluster centroids."""

from __future__ import annotations

from collections.abc import Sequence

from tablewright.functions.sql import sum_of, array_of


def squared_distance(point: Sequence[str], centroid: Sequence[str]) -> str:
    """Return the squared Euclidean distance, or null if any coordinate is null."""
    return sum_of([f"pow({p} - {c}, 2)" for p, c in zip(point, centroid, strict=True)])


def least_of(values: Sequence[str]) -> str:
    """Return the minimum of one or more expressions."""
    return values[0] if len(values) == 1 else f"least({', '.join(values)})"


def index_of(target: str, values: Sequence[str]) -> str:
    """Return the zero-based index of the first expression equal to ``target``, or null if ``target`` is null."""
    return f"int(array_position({array_of(values)}, {target})) - 1"


def cluster_label(cluster: str) -> str:
    """Format a cluster id as a categorical label, such as ``cluster_2``. Nulls are preserved."""
    return f"concat('cluster_', string({cluster}))"
