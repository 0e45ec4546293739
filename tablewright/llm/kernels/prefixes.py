"""Prefix filtering to partition a hot key's windows by their rarest tokens without losing matches (Xiao et al., 2008).

Under any global token order, the first token shared by two passages with similarity ``s`` falls within the first
``1 - s`` of each (the prefix), and within the first ``(1 - s) / (1 + s)`` (the short prefix) of the one that has
no more distinct tokens than the other. Ordering rare tokens first keeps the partitions small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm.kernels.ragged import RaggedArray, concat_ranges

_PASSAGES_PER_CHUNK = 4_096
_ROUNDING_TOLERANCE = 1e-9


class TokenOrder(NamedTuple):
    """A global token order, defined by the sorted frequent tokens and their counts. All other tokens rank first."""

    frequent: np.ndarray
    sightings: np.ndarray

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return a unique rank for each distinct token, increasing with its frequency."""
        indices = np.searchsorted(self.frequent, tokens)
        is_frequent = np.append(self.frequent, -1)[indices] == tokens
        return (
            np.append(self.sightings, 0).clip(max=2**31 - 1)[indices] * is_frequent
        ) << 32 | tokens


def assign_prefix_partitions(
    tokens: RaggedArray,
    is_cut: RaggedArray,
    order: TokenOrder,
    length: int,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return rows, their partitions, and flags for whether the row probes that partition and is indexed in it.

    If a match with another row could remove uncut words from one of a row's passages, that row probes at least
    one partition in which the other is indexed.
    """
    probe_keys, index_keys = zip(
        *_iter_probe_and_index_keys(
            tokens, is_cut, order.ranks(tokens.values), length, min_similarity
        )
    )
    entries = np.sort(
        np.concatenate(
            [np.concatenate(probe_keys) * 2, np.concatenate(index_keys) * 2 + 1]
        )
    )
    run_starts = np.flatnonzero(np.diff(entries >> 1, prepend=-1))
    first = entries[run_starts]
    last = entries[np.append(run_starts[1:], len(entries)) - 1]
    return *np.divmod(first >> 1, 2**34), first % 2 == 0, last % 2 == 1


def _iter_probe_and_index_keys(
    tokens: RaggedArray,
    is_cut: RaggedArray,
    ranks: np.ndarray,
    length: int,
    min_similarity: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the passages' probe keys and index keys, each packing a row, token and match type into one integer."""
    words_per_token = is_cut.lengths[0] - tokens.lengths[0] + 1
    cum_uncut = np.cumsum(np.append(0, ~is_cut.values))
    word_starts = concat_ranges(is_cut.offsets[:-1], tokens.lengths)
    is_token_cut = cum_uncut[word_starts + words_per_token] == cum_uncut[word_starts]
    cum_cut_runs = np.cumsum(is_token_cut & ~np.roll(is_token_cut, 1))
    uncut_ranks = np.where(is_token_cut, -1, ranks)
    counts = tokens.lengths - length + 1
    all_starts = concat_ranges(tokens.offsets[:-1], counts)
    all_rows = np.repeat(np.arange(len(counts)), counts)
    for offset in range(0, len(all_starts), _PASSAGES_PER_CHUNK):
        starts, rows = (
            arr[offset : offset + _PASSAGES_PER_CHUNK] for arr in (all_starts, all_rows)
        )
        sorted_ranks = np.sort(sliding_window_view(ranks, length)[starts], axis=1)
        is_first = np.diff(sorted_ranks, axis=1, prepend=-1) != 0
        ordinals = is_first.cumsum(axis=1) - 1
        sizes = ordinals[:, -1] + 1
        passages, positions = np.nonzero(
            is_first
            & (ordinals <= (1 - min_similarity) * sizes[:, None] + _ROUNDING_TOLERANCE)
        )
        prefix_ranks = sorted_ranks[passages, positions]
        has_duplicates = sizes[passages] < length
        in_short_prefix = (
            ordinals[passages, positions]
            <= (1 - min_similarity) / (1 + min_similarity) * sizes[passages]
            + _ROUNDING_TOLERANCE
        )

        # A match that cuts more words must share a token covering an uncut word, unless it spans a gap between cuts.
        has_gap = (
            is_token_cut[starts]
            + cum_cut_runs[starts + length - 1]
            - cum_cut_runs[starts]
            > 1
        )
        should_probe = has_gap[passages] | (
            prefix_ranks
            <= sliding_window_view(uncut_ranks, length)[starts].max(axis=1)[passages]
        )
        base_keys = rows[passages] << 34 | (prefix_ranks & 0xFFFFFFFF) << 2
        match_types = (
            (in_short_prefix, in_short_prefix),
            (in_short_prefix & has_duplicates, ~in_short_prefix),
            (~in_short_prefix, in_short_prefix & has_duplicates),
        )
        for match_type, (probe_mask, index_mask) in enumerate(match_types):
            yield base_keys[should_probe & probe_mask] + match_type, base_keys[
                index_mask
            ] + match_type
