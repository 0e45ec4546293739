"""Final step of k-means||: recluster the small set of weighted candidates within a single task."""

from __future__ import annotations

import numpy as np

MAX_ITERATIONS = 300


def generate_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int, num_starts: int, seed: int
) -> list[list[list[float]]]:
    """Run k-means ``num_starts`` times and return the distinct sets of sorted centres.

    A set has fewer than ``k`` centres only if there are fewer than ``k`` distinct points.
    """
    points_t = np.ascontiguousarray(points.T)
    weights = weights.astype(float)
    solutions = _run_lloyd_iterations(
        points_t,
        weights,
        _init_kmeans_plus_plus(
            points_t, weights, k, num_starts, np.random.default_rng([seed, k])
        ),
    )
    return np.unique(
        [sorted(centres) for centres in solutions.tolist()], axis=0
    ).tolist()


def _squared_distances(points_t: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances of shape (starts, clusters, points) for centres of shape (starts, clusters, dimensions)."""
    return sum(
        np.square(values - centres[:, :, axis, None])
        for axis, values in enumerate(points_t)
    )


def _init_kmeans_plus_plus(
    points_t: np.ndarray,
    weights: np.ndarray,
    k: int,
    num_starts: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Initialise centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates by weighted squared distance and adds the one that reduces the cost most.
    """

    def sample_points(sampling_weights: np.ndarray, sample_size: int) -> np.ndarray:
        cumulative_weights = sampling_weights.cumsum(axis=1)[:, None]
        return points_t.T[
            (
                cumulative_weights
                < (1 - rng.random((num_starts, sample_size, 1)))
                * cumulative_weights[:, :, -1:]
            ).sum(axis=2)
        ]

    centres = sample_points(weights[None], 1)
    min_distances = _squared_distances(points_t, centres)[:, 0]
    while centres.shape[1] < k and min_distances.any():
        candidates = sample_points(weights * min_distances, 2 + int(np.log(k)))
        trial_distances = np.minimum(
            min_distances[:, None], _squared_distances(points_t, candidates)
        )
        best_indices = np.arange(num_starts), (trial_distances * weights).sum(
            axis=2
        ).argmin(axis=1)
        centres = np.hstack([centres, candidates[best_indices][:, None]])
        min_distances = trial_distances[best_indices]
    return centres


def _run_lloyd_iterations(
    points_t: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on all starts at once, until each converges or reaches ``MAX_ITERATIONS``."""
    centres, active_starts = centres.copy(), np.arange(len(centres))
    median = np.median(points_t, axis=1)
    augmented_points = np.column_stack([points_t.T - median, np.ones(len(weights))])
    for _ in range(MAX_ITERATIONS):
        previous_centres = centres[active_starts]
        num_active, k, _ = previous_centres.shape
        flat_labels = (
            _nearest(augmented_points, previous_centres - median)
            + k * np.arange(num_active)[:, None]
        ).ravel()
        totals = [
            np.bincount(flat_labels, np.tile(values, num_active), num_active * k)
            for values in (weights, *(weights * points_t))
        ]
        sizes, sums = np.split(
            np.stack(totals, axis=1).reshape(num_active, k, -1), [1], axis=2
        )
        centres[active_starts] = np.divide(
            sums, sizes, out=previous_centres.copy(), where=sizes > 0
        )
        active_starts = active_starts[
            (centres[active_starts] != previous_centres).any(axis=(1, 2))
        ]
        if not len(active_starts):
            break
    return centres


def _nearest(augmented_points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each start and point ``(x, 1)``, return the index of the centre ``c`` that minimises ``|c|^2 - 2 x.c``."""
    coefficients = np.concatenate(
        [-2 * centres, np.square(centres).sum(axis=2, keepdims=True)], axis=2
    )
    return (augmented_points @ coefficients.transpose(0, 2, 1)).argmin(axis=2)
