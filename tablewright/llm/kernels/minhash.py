"""MinHash signatures, LSH band keys and connected components for a bounded tile of shingle sets."""

from __future__ import annotations

import math

import numpy as np

from tablewright.llm.kernels.ragged import RaggedArray
from tablewright.llm.kernels.shingles import GOLDEN_RATIO_64, mix64

# A pair is pruned only if its estimated similarity is more than this many standard errors below the threshold.
_FILTER_MARGIN = 5.5


def compute_signatures(sets: RaggedArray, num_hashes: int, seed: int) -> np.ndarray:
    """Compute the MinHash signature of each set. Empty sets get an all-zero signature.

    The hash functions are ``(a * x + b) mod 2^64 div 2^32`` on 32-bit keys, a strongly universal family
    (Dietzfelbinger, 1996). The division is monotonic, so it is applied after taking the minimum.
    """
    counters = np.arange(2 * num_hashes, dtype=np.uint64) + np.uint64(
        (2 * num_hashes * seed + 1) % 2**64
    )
    keys = sets.values >> 32
    non_empty = np.flatnonzero(sets.lengths)
    starts = sets.offsets[non_empty]
    hashed = np.empty_like(keys)
    signatures = np.zeros((len(sets.lengths), num_hashes), np.uint32)
    for i, (multiplier, addend) in enumerate(
        mix64(counters * GOLDEN_RATIO_64).reshape(-1, 2)
    ):
        np.multiply(keys, multiplier, out=hashed)
        hashed += addend
        signatures[non_empty, i] = np.minimum.reduceat(hashed, starts) >> 32
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature to a 64-bit LSH key, seeded with the band number."""
    keys = np.tile(np.arange(1, num_bands + 1, dtype=np.uint64), (len(signatures), 1))
    for row in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys * GOLDEN_RATIO_64 + row)
    return keys.view(np.int64)


def merge_similar_components(
    labels: np.ndarray, signatures: np.ndarray, sets: RaggedArray, min_percent: int
) -> np.ndarray:
    """Merge components connected by similar sets, assigning each merged component its smallest label.

    Pairs that already share a label are skipped, so a group of duplicates takes a single pass. Other pairs are
    filtered by signature, then verified by exact Jaccard similarity on the full sets.
    """
    labels = labels.copy()
    num_hashes = signatures.shape[1]
    threshold = min_percent / 100
    min_matching_hashes = num_hashes * threshold - _FILTER_MARGIN * math.sqrt(
        num_hashes * threshold * (1 - threshold)
    )
    for row in range(len(labels) - 1):
        candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1)
            >= min_matching_hashes
        ]
        if not len(candidates):
            continue
        row_set = sets.row(row)
        candidate_sets = sets.take(candidates)
        is_shared = (
            row_set.take(np.searchsorted(row_set, candidate_sets.values), mode="clip")
            == candidate_sets.values
        )
        overlap = np.add.reduceat(
            is_shared, candidate_sets.offsets[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlap
            >= min_percent * (len(row_set) + candidate_sets.lengths - overlap)
        ]
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
    return labels
