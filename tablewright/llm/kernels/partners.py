"""Similarity search between compact windows and all earlier windows with the same minimum token."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tablewright.llm.kernels.ragged import RaggedArray, concat_ranges

_CELLS_PER_CHUNK = 2**18
_CANDIDATES_PER_STEP = 16


class _InvertedIndex:
    """Maps each token of each excerpt to its postings: the same-group excerpts of earlier documents that contain it."""

    def __init__(
        self, tokens: RaggedArray, group_starts: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        self.leaders = group_starts
        self.rows = np.repeat(
            np.arange(len(group_starts), dtype=np.int32), tokens.lengths
        )
        keys = group_starts[self.rows] << 32 | tokens.values
        order = keys.argsort(kind="stable")
        is_new_token = _is_run_start(keys[order])
        self.listed = self.rows[order]
        list_starts = _run_start_indices(is_new_token)
        self.postings = list_starts * len(group_starts) + self.listed
        self.begins, self.counts, self.previous = np.empty((3, len(order)), np.int32)
        self.begins[order] = list_starts
        self.counts[order] = (
            _run_start_indices(is_new_token | _is_run_start(doc_ids[self.listed]))
            - list_starts
        )
        self.previous[order] = np.where(is_new_token, -1, np.roll(order, 1))

    def count_distinct(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Count the distinct tokens in the passage starting at each offset, considering only ``positions``."""
        first_starts = np.maximum(self.previous[positions] + 1, positions - length + 1)
        size = len(self.rows) + 1
        return np.cumsum(
            np.bincount(first_starts, minlength=size)
            - np.bincount(positions + 1, minlength=size)
        )

    def rarest(self, starts: np.ndarray, k: np.ndarray, length: int) -> np.ndarray:
        """Return the positions of each passage's ``k`` rarest distinct tokens with postings, padded with the last."""
        selected = np.empty((len(starts), k.max(initial=1)), np.int32)
        for chunk in _chunk_slices(len(starts), length):
            chunk_starts = starts[chunk, None]
            positions = chunk_starts + np.arange(length)
            is_eligible = (self.counts[positions] > 0) & (
                self.previous[positions] < chunk_starts
            )
            order = np.where(
                is_eligible, self.counts[positions], len(self.rows)
            ).argsort(axis=1, kind="stable")
            ranks = np.minimum(np.arange(selected.shape[1]), k[chunk, None] - 1)
            selected[chunk] = chunk_starts + np.take_along_axis(order, ranks, axis=1)
        return selected

    def first_pairs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each token's row with the first row in the token's posting list."""
        return self._pairs(
            positions, self.begins[positions], self.begins[positions] + 1
        )

    def next_pairs(
        self, positions: np.ndarray, cursors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row with its tokens' remaining postings in the next step of its group that contains any.

        ``positions`` must be sorted. ``cursors`` holds each row's first unvisited candidate row and is updated
        in place. The step size doubles up to ``_CANDIDATES_PER_STEP`` rows.
        """
        rows = self.rows[positions]
        list_starts = self.begins[positions].astype(np.int64)
        num_rows = len(self.leaders)
        list_ends = list_starts + self.counts[positions]
        start = np.clip(
            np.searchsorted(self.postings, list_starts * num_rows + cursors[rows]),
            list_starts + 1,
            list_ends,
        )
        next_candidates = np.where(
            start < list_ends, self.listed.take(start, mode="clip"), num_rows
        )
        run_starts = np.flatnonzero(_is_run_start(rows))
        group_starts = self.leaders[rows[run_starts]]
        ranks = np.minimum.reduceat(next_candidates, run_starts) - group_starts
        step_sizes = np.minimum(
            2 ** np.log2(ranks).astype(np.int64), _CANDIDATES_PER_STEP
        )
        cursors[rows[run_starts]] = (
            group_starts + (ranks // step_sizes + 1) * step_sizes
        )
        stop = np.clip(
            np.searchsorted(self.postings, list_starts * num_rows + cursors[rows]),
            start,
            list_ends,
        )
        return self._pairs(positions, start, stop)

    def _pairs(
        self, positions: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = self.rows[positions].astype(np.int64)
        num_rows = len(self.leaders)
        pairs = (
            np.repeat(rows, stop - start) * num_rows
            + self.listed[concat_ranges(start, stop - start)]
        )
        return np.divmod(_sorted_unique(pairs), num_rows)

    def are_held(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return whether each row contains the token at the corresponding position."""
        lookup_keys = self.begins[positions].astype(np.int64) * len(self.leaders) + rows
        return (
            self.postings.take(np.searchsorted(self.postings, lookup_keys), mode="clip")
            == lookup_keys
        )


def find_additional_repeats(
    tokens: RaggedArray,
    groups: np.ndarray,
    doc_ids: np.ndarray,
    is_cut: RaggedArray,
    length: int,
    min_similarity: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Find each excerpt's word ranges that repeat an earlier document in its group and are not yet fully cut.

    Excerpts must be sorted by group and document. ``is_cut`` has one flag per word and is updated in place.
    Yields rows, matching rows, start and end offsets within the excerpt, and similarities.

    A passage is compared with more candidates until all its removable words are cut or no candidates remain.
    Candidates come from prefix filtering: if a match may omit up to ``n`` of the passage's tokens that occur in
    earlier documents, it must contain one of the ``n + 1`` rarest, so only their posting lists are probed.
    """
    group_starts = _run_start_indices(_is_run_start(groups))
    index = _InvertedIndex(tokens, group_starts, doc_ids)
    shared = np.flatnonzero(index.counts)
    starts = concat_ranges(tokens.offsets[:-1], tokens.lengths - length + 1)
    sizes = index.count_distinct(np.arange(len(tokens.values)), length)[starts]
    min_sizes = np.full(len(groups), length)
    passage_groups = group_starts[index.rows[starts]]
    np.minimum.at(min_sizes, passage_groups, sizes)
    overlap_bound = min_similarity * np.maximum(
        sizes, (sizes + min_sizes[passage_groups]) / (1 + min_similarity)
    )
    min_overlap = np.full(len(tokens.values), length + 1)
    min_overlap[starts] = np.maximum(np.ceil(overlap_bound - 1e-9), 1)
    slack = index.count_distinct(shared, length)[starts] - min_overlap[starts]
    starts = starts[slack >= 0]
    slack = slack[slack >= 0]

    rows, extra_words = index.rows[starts], is_cut.lengths[0] - tokens.lengths[0]
    span_starts = shared[np.searchsorted(shared, starts)] + rows * extra_words
    span_stops = (
        shared[np.searchsorted(shared, starts + length) - 1]
        + (rows + 1) * extra_words
        + 1
    )
    is_active = _has_uncut_words(is_cut, span_starts, span_stops)
    prefixes = index.rarest(starts[is_active], slack[is_active] + 1, length)
    span_starts, span_stops, rows, cursors = (
        span_starts[is_active],
        span_stops[is_active],
        rows[is_active],
        group_starts + 1,
    )
    probes, candidates = index.first_pairs(_sorted_unique(prefixes))
    while len(probes):
        has_candidates = np.isin(rows, probes)
        passes_filter = _passes_overlap_filter(
            tokens, index, probes, candidates, min_overlap, length
        )
        probes = probes[passes_filter]
        candidates = candidates[passes_filter]
        start, stop, similarity = compare_windows(
            tokens, index.previous, probes, candidates, length, min_similarity
        )
        offsets = is_cut.offsets[probes]
        stop = stop + extra_words
        is_new_cut = (similarity >= min_similarity) & _has_uncut_words(
            is_cut, offsets + start, offsets + stop
        )
        is_cut.values[
            concat_ranges((offsets + start)[is_new_cut], (stop - start)[is_new_cut])
        ] = True
        if is_new_cut.any():
            yield probes[is_new_cut], candidates[is_new_cut], start[is_new_cut], stop[
                is_new_cut
            ], similarity[is_new_cut]
        is_active = has_candidates & _has_uncut_words(is_cut, span_starts, span_stops)
        if not is_active.any():
            return
        prefixes, span_starts, span_stops, rows = (
            arr[is_active] for arr in (prefixes, span_starts, span_stops, rows)
        )
        probes, candidates = index.next_pairs(_sorted_unique(prefixes), cursors)


def _passes_overlap_filter(
    tokens: RaggedArray,
    index: _InvertedIndex,
    probes: np.ndarray,
    candidates: np.ndarray,
    min_overlap: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return whether each candidate's whole window meets the minimum overlap of any passage in its probe row."""
    lengths = tokens.offsets[probes + 1] - tokens.offsets[probes]
    positions = concat_ranges(tokens.offsets[probes], lengths)
    cum_overlap = np.cumsum(
        np.pad(
            index.are_held(positions, np.repeat(candidates, lengths)), (1, length - 1)
        )
    )
    has_min_overlap = (
        cum_overlap[length:] - cum_overlap[:-length] >= min_overlap[positions]
    )
    return np.logical_or.reduceat(has_min_overlap, np.cumsum(lengths) - lengths)


def compare_windows(
    tokens: RaggedArray,
    previous: np.ndarray,
    probes: np.ndarray,
    candidates: np.ndarray,
    length: int,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare every passage of the probe window with every passage of the candidate window, for each pair of rows.

    ``previous`` holds the position of each token's previous occurrence. Returns the start and exclusive stop of
    the probe tokens shared by similar passages, and the maximum Jaccard similarity.
    """
    (match_start, match_stop), max_similarity = np.zeros(
        (2, len(probes)), np.int64
    ), np.zeros(len(probes))
    positions = np.arange(2 * length - 1)
    starts = np.arange(length)[:, None]
    in_passage = (starts <= positions) & (positions < starts + length)

    def encode_passages(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the padded tokens and a 0/1 mask per passage marking the first occurrence of each token."""
        values = tokens.values.take(tokens.offsets[rows, None] + positions, mode="clip")
        first_starts = (
            previous.take(tokens.offsets[rows, None] + positions, mode="clip")
            + 1
            - tokens.offsets[rows, None]
        )
        in_bounds = (
            starts + length
            <= (tokens.offsets[rows + 1] - tokens.offsets[rows])[:, None, None]
        )
        return values, (
            in_passage & in_bounds & (first_starts[:, None, :] <= starts)
        ).astype(np.float32)

    for chunk in _chunk_slices(len(probes), len(positions) ** 2):
        (left, left_sets), (right, right_sets) = encode_passages(
            probes[chunk]
        ), encode_passages(candidates[chunk])
        in_right_set = (left[:, :, None] == right[:, None, :]).astype(
            np.float32
        ) @ right_sets.transpose(0, 2, 1)
        intersection = (left_sets @ in_right_set).astype(np.float64)
        union = (
            left_sets.sum(axis=2)[:, :, None]
            + right_sets.sum(axis=2)[:, None, :]
            - intersection
        )
        similarity = intersection / np.maximum(union, 1)
        match_counts = in_passage.T.astype(np.float32) @ (
            similarity >= min_similarity
        ).astype(np.float32)
        is_shared = np.einsum("ptu,ptu->pt", match_counts, in_right_set) > 0
        match_start[chunk], match_stop[chunk] = is_shared.argmax(axis=1), (
            is_shared * (positions + 1)
        ).max(axis=1)
        max_similarity[chunk] = similarity.max(axis=(1, 2))
    return match_start, match_stop, max_similarity


def _has_uncut_words(
    is_cut: RaggedArray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    flags, lengths = is_cut.values, stops - starts
    if lengths.sum() < len(flags):
        flags = flags[concat_ranges(starts, lengths)]
        stops = np.cumsum(lengths)
        starts = stops - lengths
    cum_uncut = np.concatenate([[0], np.cumsum(~flags)])
    return cum_uncut[stops] > cum_uncut[starts]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=None)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def _chunk_slices(count: int, cells_per_item: int) -> Iterator[slice]:
    chunk_size = max(_CELLS_PER_CHUNK // cells_per_item, 1)
    return (slice(start, start + chunk_size) for start in range(0, count, chunk_size))
