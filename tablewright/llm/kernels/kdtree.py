"""A balanced kd-tree for incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class KdTree:
    """A kd-tree with ``2 ** depth`` leaves and median splits on the highest-variance axis, heap-indexed from 1.

    Args:
        points: The points to index. At least ``2 ** depth`` are required.
        is_sample: Whether ``points`` is a sample, so the leaves must also cover unseen points. If so, their
            bounding boxes extend to the split planes instead of fitting the points tightly.
    """

    def __init__(self, points: np.ndarray, depth: int, is_sample: bool = False) -> None:
        self.num_leaves = 2**depth
        self._depth = depth
        self._points = points
        self._axes, self._splits = np.zeros(self.num_leaves, int), np.zeros(
            self.num_leaves
        )
        node_rows = {1: np.arange(len(points))}
        lows = np.full((2 * self.num_leaves, points.shape[1]), -np.inf)
        highs = -lows
        for node in range(1, self.num_leaves):
            rows = node_rows.pop(node)
            axis = points[rows].std(axis=0).argmax()
            node_rows[2 * node], node_rows[2 * node + 1] = np.array_split(
                rows[points[rows, axis].argsort(kind="stable")], 2
            )
            self._axes[node], self._splits[node] = (
                axis,
                points[node_rows[2 * node + 1][0], axis],
            )
            lows[2 * node : 2 * node + 2], highs[2 * node : 2 * node + 2] = (
                lows[node],
                highs[node],
            )
            highs[2 * node, axis] = lows[2 * node + 1, axis] = self._splits[node]
        self._leaves = list(node_rows.values())
        if is_sample:
            self._lows, self._highs = lows[self.num_leaves :], highs[self.num_leaves :]
            self._points, self._leaves = points[:0], []
        else:
            self._lows = np.array([points[leaf].min(axis=0) for leaf in self._leaves])
            self._highs = np.array([points[leaf].max(axis=0) for leaf in self._leaves])

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        nodes = np.ones(len(points), int)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] >= self._splits[nodes]
            )
        return nodes - self.num_leaves

    def leaf_bounds(self, point: np.ndarray) -> np.ndarray:
        """Return, for each leaf, a lower bound on the squared distance from ``point`` to any point in it."""
        return np.square(np.clip(point, self._lows, self._highs) - point).sum(axis=1)

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and squared distances, nearest first, in chunks that double in size.

        Leaves are visited nearest first, and a row is yielded once no unvisited leaf can contain a closer one.
        """
        bounds = self.leaf_bounds(point)
        unvisited = bounds.argsort()
        rows, distances, num_to_visit, chunk_size = np.zeros(0, int), np.zeros(0), 4, 32
        while len(unvisited):
            new_rows = np.concatenate(
                [self._leaves[leaf] for leaf in unvisited[:num_to_visit]]
            )
            unvisited, num_to_visit = unvisited[num_to_visit:], 4 * num_to_visit
            diffs = self._points[new_rows] - point
            rows = np.append(rows, new_rows)
            distances = np.append(distances, np.einsum("ij,ij->i", diffs, diffs))
            is_ready = distances <= (bounds[unvisited[0]] if len(unvisited) else np.inf)
            ready = np.flatnonzero(is_ready)[distances[is_ready].argsort()]
            while len(ready):
                yield rows[ready[:chunk_size]], distances[ready[:chunk_size]]
                ready = ready[chunk_size:]
                chunk_size = 2 * chunk_size
            rows = rows[~is_ready]
            distances = distances[~is_ready]
