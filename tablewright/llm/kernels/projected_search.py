"""Approximate nearest-neighbour search within one bounded shard, using a random projection."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tablewright.llm.kernels.kdtree import KdTree

_LEAF_ROWS = 32


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) for the given probability by bisection."""

    def cdf(value: float) -> float:
        shape, half = degrees_of_freedom / 2, value / 2
        terms = range(int(value) + 100)
        return sum(
            math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
            for n in terms
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class GaussianProjection:
    """A Gaussian random projection, which scales each squared distance by a chi-square random variable.

    Attributes:
        stretch: The chi-square quantile beyond which a candidate is pruned.
    """

    matrix: np.ndarray
    stretch: float

    @classmethod
    def draw(
        cls, dimensions: int, num_projections: int, confidence: float, seed: int
    ) -> GaussianProjection:
        """Sample a projection under which any given neighbour survives pruning with probability ``confidence``."""
        matrix = np.random.default_rng(seed).standard_normal(
            (dimensions, num_projections)
        )
        return cls(matrix, chi_square_quantile(confidence, num_projections))

    def reach(self, radius: float, projected_query: np.ndarray) -> float:
        """Return the squared projected distance beyond which the search stops, with a tolerance for rounding error."""
        return self.stretch * (radius**2 + 1e-22 * (projected_query @ projected_query))


class VectorShard:
    """A shard of vectors, indexed by a kd-tree over their projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: GaussianProjection
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        self._tree = KdTree(
            vectors @ projection.matrix, max(len(ids) // _LEAF_ROWS, 1).bit_length() - 1
        )
        self.num_verified = 0

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of up to ``k`` neighbours within ``radius``, excluding ``query_id``.

        Candidates are verified in order of projected distance. The search stops once the chi-square test shows
        that the next candidate is unlikely to be closer than the current ``k``-th neighbour.
        """
        projected_query = query @ self._projection.matrix
        ids = np.zeros(0, np.int64)
        distances = np.zeros(0)
        for rows, projected_sq_distances in self._tree.nearest_first(projected_query):
            rows = rows[
                projected_sq_distances
                <= self._projection.reach(radius, projected_query)
            ]
            if not len(rows):
                break
            self.num_verified += len(rows)
            diffs = self._vectors[rows]
            diffs -= query
            exact_distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            is_match = (exact_distances <= radius) & (self._ids[rows] != query_id)
            if is_match.any():
                ids = np.append(ids, self._ids[rows[is_match]])
                distances = np.append(distances, exact_distances[is_match])
                top_k = np.lexsort((ids, distances))[:k]
                ids, distances = ids[top_k], distances[top_k]
                radius = distances[-1] if len(top_k) == k else radius
        return ids, distances
