"""Near-duplicate passage detection and removal across documents, using compact windows (Peng et al., 2023).

A passage is any run of ``min_words`` words, and its tokens are its shingles. For a given hash function, the
passages with the same min-hash token form a compact window: an interval of start positions, derived from the
Cartesian tree of the document's hashes. A text of ``n`` words has only about ``2n / min_words`` windows.

1. Match each window to the first document containing its min-hash token. This yields one match per window,
   no matter how many documents share a passage.
2. Interval-join the matches that align a document to the same source at the same shift. Start positions
   covered by enough hash functions become candidates and are verified on the shingle sets of both passages.
3. The first document containing a token may not contain the passage. So if all windows of a start position
   occur earlier but no identical source was found, look it up again by full-passage hash among all passages
   with the same min-hash token. This guarantees that no exact duplicate is missed.
4. Compare each window that still has unremoved words to all earlier windows with the same min-hash token, at
   every shift, until those words are removed or no candidates remain. Exact duplicates are represented by
   their first occurrence. Whether a near-duplicate is found therefore depends only on the hash functions, not
   on the contents of other documents. Windows of a frequent token are first partitioned by their rarest
   tokens (prefix filtering), which never separates a similar pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.sql import to_column_map, let, aliased_columns, struct_of
from tablewright.llm.batches import map_group_slices, map_texts
from tablewright.llm.columns import (
    broadcast_if_small,
    unique_column_name,
    select_id_and_text,
)
from tablewright.llm.groups import with_salted_blocks, with_group_aggregates
from tablewright.llm.kernels import partners, prefixes, windows
from tablewright.llm.kernels.ragged import RaggedArray, concat_ranges
from tablewright.llm.kernels.shingles import hash_ngrams, mix64, hash_words
from tablewright.operators.joins import join_skewed, join_group_stats
from tablewright.workspace import (
    Store,
    materialize,
    scratch_tables,
    repartition_for_parallelism,
    temporary_copy,
)

# ``version`` is a hash of the text, which distinguishes rows with the same id but different texts.
_DOCUMENT_KEYS = ("doc_id", "version")
_ALIGNMENT_KEYS = ("source_id", "source_version", "shift")
_INTERVAL_SCHEMA = "doc_id bigint, version int, first int, last int"
_IS_AFTER_SOURCE = "doc_id > source_id"

_TOKENS_PER_REQUEST = 2**20
_WINDOWS_PER_BLOCK = 4_096

# Tokens are ordered by frequency in a 1-in-N sample of windows. The order does not affect which words are found.
_WINDOWS_PER_TOKEN_SAMPLE = 16
_MAX_FREQUENT_TOKENS = 2**18

# An alignment with a single vote is usually a common phrase, which the exhaustive search (step 4) rejects faster.
_ALIGNMENT_VOTES = 2

# Intervals touching the same segment of start positions count as overlapping, so the overlap test is an equi-join.
_STARTS_PER_SEGMENT = 32


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds and search parameters for near-duplicate passage detection.

    Attributes:
        min_words: number of words in a passage.
        shingle_words: number of words in a shingle.
        min_similarity: minimum Jaccard similarity of two passages' shingle sets.
        num_hashes: number of hash functions, each producing its own windows.
        min_agreeing: number of hash functions under which two passages must share a min-hash token to
            guarantee a comparison. With 1 of 4, this covers all but 1 in 625 pairs of similarity 0.8.
        seed: random seed for the hash functions.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    num_hashes: int = 4
    min_agreeing: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_agreeing <= self.num_hashes
        ):
            raise ValueError(f"these settings can find nothing: {self}")

    @property
    def tokens(self) -> int:
        """Number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove passages of ``text`` that duplicate a document with a smaller id; add ``removed_words`` and ``spans``.

    Each span has ``start`` and exclusive ``end`` word offsets into the original text, the ``source_id`` of a
    document it duplicates, and the ``similarity`` of its best-matching passage. Spans are trimmed to the
    words that actually repeat and are at least ``min_words`` long. Matching ignores ASCII case and
    whitespace differences; whitespace outside the spans is preserved.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. Repeats within a
    document are kept, and rows that share an id count as one document, so duplicate rows get identical
    results. Rows with a null id are excluded from matching. Other columns are passed through, and empty input
    produces empty output.
    """
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .selectExpr("doc_id", "hash(text) AS version", "text")
    )
    match_col = unique_column_name(docs, "_found")
    with scratch_tables(docs.sparkSession) as store:
        spans_by_doc = _merge_spans(
            _find_repeats(texts, settings, store), settings.min_words
        )
        removals = materialize(spans_by_doc.selectExpr(f"struct(*) AS {match_col}"))
    join_condition = F.expr(
        f"doc_id = {match_col}.doc_id AND hash(text) = {match_col}.version"
    )
    spans = f"coalesce({match_col}.spans, array())"
    output_exprs = {
        "text": f"if({match_col} IS NULL, text, {_remove_spans(f'{match_col}.spans')})",
        "removed_words": f"aggregate({spans}, 0L, (_sum, _span) -> _sum + _span.end - _span.start)",
        "spans": spans,
    }
    return (
        docs.join(broadcast_if_small(removals), join_condition, "left")
        .withColumns(to_column_map(output_exprs))
        .drop(match_col)
    )


def _find_repeats(
    texts: DataFrame, settings: PassageSettings, store: Store
) -> DataFrame:
    """Return the word ranges that duplicate an earlier document. Ranges may overlap."""
    schema = f"{_INTERVAL_SCHEMA}, key bigint, centre int, first_centre int, hash_number tinyint"
    with temporary_copy(
        map_texts(texts, partial(_compute_windows, settings=settings), schema)
    ) as all_windows:
        source_aggs = {
            "source_version": "min_by(version, doc_id)",
            "source_centre": "min_by(first_centre, doc_id)",
        }
        matched = _with_source(all_windows, **source_aggs).selectExpr(
            "*", "source_centre - centre AS shift"
        )
        shared = store(
            matched.select(
                *_DOCUMENT_KEYS, "first", "last", *_ALIGNMENT_KEYS, "key", "hash_number"
            )
        )

    min_votes = max(settings.min_agreeing, _ALIGNMENT_VOTES)
    candidates = _find_covered_ranges(
        shared.filter(_IS_AFTER_SOURCE), [*_DOCUMENT_KEYS, *_ALIGNMENT_KEYS], min_votes
    )
    with scratch_tables(texts.sparkSession) as temp_store:
        verified = store(
            _verify_candidates(texts, temp_store(candidates), settings, temp_store)
        )
    with scratch_tables(texts.sparkSession) as temp_store:
        exact_repeats = store(
            _find_exact_repeats(
                texts,
                _find_unresolved_intervals(shared, verified, settings, temp_store),
                settings,
                temp_store,
            )
        )
    repeats = verified.select(*exact_repeats.columns).union(exact_repeats)
    additional_repeats = _find_additional_repeats(
        texts,
        _find_unresolved_groups(shared, repeats, settings, store),
        settings,
        store,
    )
    return repeats.select(*additional_repeats.columns).union(additional_repeats)


def _with_source(rows: DataFrame, **extra_aggs: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple documents, adding the smallest document id as ``source_id``."""
    with_id_range = with_group_aggregates(
        rows,
        "key",
        "doc_id",
        source_id="min(doc_id)",
        last_id="max(doc_id)",
        **extra_aggs,
    )
    return with_id_range.filter("source_id < last_id")


def _find_unresolved_intervals(
    shared: DataFrame, verified: DataFrame, settings: PassageSettings, store: Store
) -> DataFrame:
    """Return intervals covering every start that may still be an exact duplicate, and its first occurrence.

    Each window adds a vote to its start positions. A start already verified as identical to an earlier one is
    neither unresolved nor a first occurrence, so negative votes exclude it.
    """
    resolved_votes = verified.filter("is_identical").selectExpr(
        *_DOCUMENT_KEYS, "first", "last", f"-{settings.num_hashes}"
    )

    def find_unresolved_ranges(windows_df: DataFrame, min_votes: int) -> DataFrame:
        votes = windows_df.selectExpr(
            *_DOCUMENT_KEYS, "first", "last", "1 AS votes"
        ).union(resolved_votes)
        return _find_covered_ranges(votes, _DOCUMENT_KEYS, min_votes, "votes")

    segments_expr = f"explode(sequence(first DIV {_STARTS_PER_SEGMENT}, last DIV {_STARTS_PER_SEGMENT})) AS stretch"
    unresolved_segments = find_unresolved_ranges(
        shared.filter(_IS_AFTER_SOURCE), settings.num_hashes
    ).selectExpr(*_DOCUMENT_KEYS, segments_expr)
    # Identical passages share a min-hash token under every hash function, so one function finds them all.
    first_hash_windows = shared.filter("hash_number = 0")
    window_segments = first_hash_windows.filter(_IS_AFTER_SOURCE).selectExpr(
        *_DOCUMENT_KEYS, "key", segments_expr
    )
    unresolved_keys = (
        window_segments.join(unresolved_segments, [*_DOCUMENT_KEYS, "stretch"], "semi")
        .select("key")
        .distinct()
    )
    candidate_windows = join_group_stats(
        first_hash_windows, store(unresolved_keys), ["key"]
    )
    return find_unresolved_ranges(
        shared.unionByName(candidate_windows), settings.num_hashes + 1
    )


def _find_covered_ranges(
    intervals: DataFrame, keys: Sequence[str], min_weight: int, weight: str = "1"
) -> DataFrame:
    """Return, per key, the maximal ranges covered by intervals with a total weight of at least ``min_weight``.

    This is a sweep-line interval join: each interval becomes a positive and a negative delta, which cancel
    where intervals are adjacent. The aggregation and the running sum share one shuffle.
    """
    partitioned = intervals.repartition(*keys)
    deltas = partitioned.selectExpr(
        *keys, f"stack(2, first, {weight}, last + 1, -{weight}) AS (first, step)"
    )
    net_deltas = (
        deltas.groupBy(*keys, "first")
        .agg(*aliased_columns(step="sum(step)"))
        .filter("step != 0")
    )
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY first)"
    return (
        net_deltas.selectExpr("*", f"sum(step) {over_clause} AS depth")
        .filter(f"(depth >= {min_weight}) != (depth - step >= {min_weight})")
        .selectExpr("*", f"lead(first) {over_clause} - 1 AS last")
        .filter(f"depth >= {min_weight}")
        .select(*keys, "first", "last")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, settings: PassageSettings, store: Store
) -> DataFrame:
    """Join each candidate's shingles to those of its source and return the runs of similar passages."""
    source_exprs = ["source_id", "source_version", "first + shift", "last + shift"]
    source_intervals = (
        candidates.selectExpr(*source_exprs)
        .toDF(*_DOCUMENT_KEYS, "first", "last")
        .distinct()
    )
    intervals = candidates.unionByName(
        source_intervals, allowMissingColumns=True
    ).select(*_DOCUMENT_KEYS, "first", "last", *_ALIGNMENT_KEYS)
    schema = f"{_INTERVAL_SCHEMA}, source_id bigint, source_version int, shift int, tokens binary"
    excerpts = store(
        _map_text_intervals(
            texts, intervals, partial(_build_excerpts, settings=settings), schema, store
        )
    )

    join_keys = ["source_id", "source_version", "source_first", "source_last"]
    candidate_excerpts = excerpts.filter("shift IS NOT NULL").withColumns(
        to_column_map(dict(zip(join_keys[2:], source_exprs[2:])))
    )
    source_excerpts = (
        excerpts.filter("shift IS NULL")
        .select(*_DOCUMENT_KEYS, "first", "last", "tokens")
        .toDF(*join_keys, "source_tokens")
    )
    # Duplicate input rows produce duplicate excerpts, which would fan out the join.
    pairs = join_skewed(
        candidate_excerpts, source_excerpts.dropDuplicates(join_keys), join_keys
    )
    schema = f"{_INTERVAL_SCHEMA}, start int, end int, source_id bigint, similarity double, is_identical boolean"
    return map_texts(
        pairs, partial(_find_similar_runs, settings=settings), schema, "tokens"
    )


def _find_exact_repeats(
    texts: DataFrame, candidates: DataFrame, settings: PassageSettings, store: Store
) -> DataFrame:
    hash_fn = partial(_hash_passages, settings=settings)
    passages = store(
        _map_text_intervals(
            texts, candidates, hash_fn, f"{_INTERVAL_SCHEMA}, key bigint", store
        )
    )
    duplicates = _with_source(passages).filter(_IS_AFTER_SOURCE)
    return _find_covered_ranges(
        duplicates, [*_DOCUMENT_KEYS, "source_id"], 1
    ).selectExpr(
        "*",
        "first AS start",
        f"last + {settings.min_words} AS end",
        "1D AS similarity",
        "true AS is_identical",
    )


def _find_unresolved_groups(
    shared: DataFrame, repeats: DataFrame, settings: PassageSettings, store: Store
) -> DataFrame:
    """Return windows that may still have duplicate words, and all their candidate sources.

    ``cuts`` holds the bounds of the word ranges already removed from each window.
    """
    removed_ranges = repeats.selectExpr(
        *_DOCUMENT_KEYS, "false AS is_copy", "start AS first", "end - 1 AS last"
    )
    duplicate_starts = repeats.filter("is_identical").selectExpr(
        *_DOCUMENT_KEYS, "true", "first", "last"
    )
    merged_ranges = _find_covered_ranges(
        removed_ranges.union(duplicate_starts), [*_DOCUMENT_KEYS, "is_copy"], 1
    )
    range_aggs = aliased_columns(
        cuts="collect_list(array(first, last)) FILTER (WHERE NOT is_copy)",
        copies="collect_list(array(first, last)) FILTER (WHERE is_copy)",
    )
    # Passages that agree under ``min_agreeing`` hash functions must agree under at least one in this subset.
    search_windows = shared.filter(
        f"hash_number <= {settings.num_hashes - settings.min_agreeing}"
    )
    with_ranges = join_group_stats(
        search_windows,
        store(merged_ranges.groupBy(*_DOCUMENT_KEYS).agg(*range_aggs)),
        _DOCUMENT_KEYS,
        "left",
    )
    originals = with_ranges.filter(
        "exists(copies, _copy -> _copy[0] <= first AND _copy[1] >= last) IS NOT TRUE"
    )
    last_word = f"last + {settings.min_words - 1}"
    status_cols = aliased_columns(
        cuts=f"flatten(filter(cuts, _cut -> _cut[0] <= {last_word} AND _cut[1] >= first))",
        is_open=f"{_IS_AFTER_SOURCE} AND exists(cuts, _cut -> _cut[0] <= first AND _cut[1] >= {last_word}) IS NOT TRUE",
    )
    flagged = store(
        originals.select(*_DOCUMENT_KEYS, "first", "last", "key", *status_cols)
    )
    with_key_stats = with_group_aggregates(
        flagged,
        "key",
        "doc_id",
        last_open="max(if(is_open, doc_id, NULL))",
        size="count(*)",
    )
    return with_key_stats.filter("is_open OR doc_id < last_open").selectExpr(
        *_DOCUMENT_KEYS,
        "first",
        "last",
        "key",
        "cuts",
        f"size > {_WINDOWS_PER_BLOCK} AS is_crowded",
    )


def _find_additional_repeats(
    texts: DataFrame, windows_df: DataFrame, settings: PassageSettings, store: Store
) -> DataFrame:
    """Search the windows of each key for duplicates as one tile, splitting skewed keys into multiple tiles."""
    # These windows occur in most documents, so collect them in the same shuffle that joins them to the texts.
    starts_per_request = max(
        _TOKENS_PER_REQUEST // (settings.num_hashes * settings.tokens), 1
    )
    requests = repartition_for_parallelism(windows_df, _DOCUMENT_KEYS).groupBy(
        *_DOCUMENT_KEYS, *aliased_columns(block=f"first DIV {starts_per_request}")
    )
    interval_lists = requests.agg(
        *aliased_columns(
            intervals=f"collect_list(struct({', '.join(windows_df.columns)}))"
        )
    )
    schema = f"{_INTERVAL_SCHEMA}, key bigint, cuts array<int>, is_crowded boolean, tokens binary"
    with_texts = texts.join(interval_lists.hint("merge"), list(_DOCUMENT_KEYS))
    raw_excerpts = map_texts(
        with_texts, partial(_build_excerpts, settings=settings), schema
    )
    excerpts = store(
        raw_excerpts.selectExpr("*", "monotonically_increasing_id() AS excerpt")
    )

    unskewed = excerpts.filter("NOT is_crowded").selectExpr(
        *_DOCUMENT_KEYS, "first", "cuts", "tokens", "key AS tile"
    )
    skewed = excerpts.filter("is_crowded")
    tiles = (
        unskewed
        if skewed.isEmpty()
        else unskewed.unionByName(_tile_skewed_keys(skewed, settings, store))
    )
    schema = "doc_id bigint, version int, start int, end int, source_id bigint, similarity double"
    return map_group_slices(
        tiles,
        "tile",
        [*_DOCUMENT_KEYS, "first"],
        partial(_search_tiles, settings=settings),
        schema,
    )


def _tile_skewed_keys(
    excerpts: DataFrame, settings: PassageSettings, store: Store
) -> DataFrame:
    """Use prefix filtering to group each window with earlier windows of its key that share one of its rarest tokens.

    Partitions that are still too large get one tile per pair of a probe block (``seeks``) and an index block
    (``serves``). A window that is only on the index side of a tile is marked as fully removed in that tile.
    """
    partition_fn = partial(
        _assign_prefix_partitions, order=_build_token_order(excerpts), settings=settings
    )
    schema = "excerpt bigint, doc_id bigint, part bigint, seeks boolean, serves boolean"
    partitions = with_group_aggregates(
        store(map_texts(excerpts, partition_fn, schema, "tokens")),
        "part",
        "excerpt",
        first_serving="min(if(serves, doc_id, NULL))",
        last_seeking="max(if(seeks, doc_id, NULL))",
        num_seeking="sum(int(seeks))",
        num_serving="sum(int(serves))",
    )
    tiling_cols = aliased_columns(
        seeks="(seeks AND doc_id > first_serving) IS TRUE",
        serves="(serves AND doc_id < last_seeking) IS TRUE",
        height=f"ceil(num_seeking / {_WINDOWS_PER_BLOCK})",
        width=f"ceil(num_serving / {_WINDOWS_PER_BLOCK})",
    )
    assignments = partitions.select("excerpt", "part", *tiling_cols).filter(
        "seeks OR serves"
    )
    tile_row, tile_column = (
        f"pmod(xxhash64(doc_id, first), {dimension})"
        for dimension in ("height", "width")
    )
    probe_tiles = f"if(seeks, transform(sequence(0L, width - 1), _column -> xxhash64(part, {tile_row}, _column)), array())"
    index_tiles = f"if(serves, transform(sequence(0L, height - 1), _row -> xxhash64(part, _row, {tile_column})), array())"
    tiled = assignments.join(excerpts.hint("merge"), "excerpt").selectExpr(
        "*", f"posexplode(array_union({probe_tiles}, {index_tiles})) AS (place, tile)"
    )
    cuts_expr = f"if(seeks AND place < width, cuts, array(first, last + {settings.min_words - 1})) AS cuts"
    return tiled.selectExpr(*_DOCUMENT_KEYS, "first", cuts_expr, "tokens", "tile")


def _build_token_order(excerpts: DataFrame) -> prefixes.TokenOrder:
    sample = excerpts.filter(
        f"pmod(xxhash64(doc_id, key), {_WINDOWS_PER_TOKEN_SAMPLE}) = 0"
    ).select("doc_id", "tokens")
    doc_tokens = map_texts(
        sample, _explode_tokens, "doc_id bigint, token bigint", "tokens"
    )
    doc_frequencies = (
        doc_tokens.groupBy("token")
        .agg(*aliased_columns(sightings="count(DISTINCT doc_id)"))
        .filter("sightings > 1")
    )
    frequent_tokens = (
        doc_frequencies.orderBy(F.desc("sightings"), "token")
        .limit(_MAX_FREQUENT_TOKENS)
        .toArrow()
        .sort_by("token")
    )
    return prefixes.TokenOrder(
        frequent_tokens["token"].to_numpy(), frequent_tokens["sightings"].to_numpy()
    )


def _map_text_intervals(
    texts: DataFrame,
    intervals: DataFrame,
    batch_fn: Callable,
    schema: str,
    store: Store,
) -> DataFrame:
    """Join texts to size-bounded lists of their ``intervals`` and apply ``batch_fn`` to the result."""
    load_expr = f"(last - first + 64) / {_TOKENS_PER_REQUEST}"
    blocks = with_salted_blocks(
        store(intervals), _DOCUMENT_KEYS, "first, last", load_expr, store
    ).groupBy(*_DOCUMENT_KEYS, "block")
    interval_lists = store(
        blocks.agg(
            *aliased_columns(
                intervals=f"collect_list(struct({', '.join(intervals.columns)}))"
            )
        )
    )
    return map_texts(
        texts.join(broadcast_if_small(interval_lists), list(_DOCUMENT_KEYS)),
        batch_fn,
        schema,
    )


def _merge_spans(repeats: DataFrame, min_words: int) -> DataFrame:
    """Merge each document's overlapping and adjacent ranges into a sorted list of ``spans``."""
    window_spec = f"PARTITION BY {', '.join(_DOCUMENT_KEYS)} ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_span_ids = repeats.selectExpr(
        "*", f"if(start <= {prev_max_end}, 0, 1) AS opens"
    ).selectExpr("*", f"sum(opens) OVER ({window_spec}) AS span")
    span_struct = struct_of(
        start="min(start)",
        end="max(end)",
        source_id="min_by(source_id, (-similarity, source_id))",
        similarity="max(similarity)",
    )
    spans = with_span_ids.groupBy(*_DOCUMENT_KEYS, "span").agg(
        *aliased_columns(merged=span_struct)
    )
    valid_spans = spans.filter(f"merged.end - merged.start >= {min_words}")
    return valid_spans.groupBy(*_DOCUMENT_KEYS).agg(
        *aliased_columns(spans="array_sort(collect_list(merged))")
    )


def _remove_spans(spans: str) -> str:
    """Return SQL that removes the words in ``spans`` from ``text``, along with their trailing whitespace."""
    words = r"regexp_extract_all(text, r'[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+', 0)"
    retained_text = "array_join(slice(_words, _from + 1, _to - _from), '')"
    bounds = f"array_prepend({spans}.end, 0), array_append({spans}.start, size(_words))"
    return let(
        "_words",
        words,
        f"array_join(zip_with({bounds}, (_from, _to) -> {retained_text}), '')",
    )


def _hash_shingles(batch: pa.RecordBatch, settings: PassageSettings) -> RaggedArray:
    return hash_ngrams(hash_words(batch["text"]), settings.shingle_words)


def _build_interval_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    key_columns = {name: batch[name].take(rows) for name in _DOCUMENT_KEYS}
    return pa.record_batch(
        {
            **key_columns,
            "first": first.astype(np.int32),
            "last": last.astype(np.int32),
            **extra_columns,
        }
    )


def _compute_windows(
    batch: pa.RecordBatch, settings: PassageSettings
) -> pa.RecordBatch:
    tokens = _hash_shingles(batch, settings)
    window_batches = []
    salts = np.random.default_rng(settings.seed).integers(
        2**64, size=settings.num_hashes, dtype=np.uint64
    )
    for hash_number, salt in enumerate(salts):
        hashes = RaggedArray(mix64(tokens.values ^ salt), tokens.offsets)
        centres, firsts, lasts = windows.compact_windows(hashes, settings.tokens)
        rows = np.searchsorted(tokens.offsets, centres, side="right") - 1
        keys = hashes.values[centres].view(np.int64)
        row_offsets = tokens.offsets[rows]
        positions = (centres - row_offsets).astype(np.int32)
        _, first_indices, inverse_indices = np.unique(
            keys ^ rows, return_index=True, return_inverse=True
        )
        extra_columns = {
            "key": keys,
            "centre": positions,
            "first_centre": positions[first_indices[inverse_indices]],
            "hash_number": np.full(len(keys), hash_number, np.int8),
        }
        window_batches.append(
            _build_interval_batch(
                batch, rows, firsts - row_offsets, lasts - row_offsets, **extra_columns
            )
        )
    return pa.concat_batches(window_batches)


def _extract_interval_tokens(
    batch: pa.RecordBatch, settings: PassageSettings
) -> tuple[pa.RecordBatch, RaggedArray]:
    """Return the flattened intervals and the tokens of their passages. Out-of-bounds positions are padded with 0."""
    tokens = _hash_shingles(batch, settings)
    intervals = pa.RecordBatch.from_struct_array(batch["intervals"].flatten())
    first = intervals["first"].to_numpy()
    lengths = intervals["last"].to_numpy() - first + settings.tokens
    rows = np.repeat(
        np.repeat(np.arange(len(batch)), batch["intervals"].value_lengths()), lengths
    )
    positions = concat_ranges(first, lengths)
    in_bounds = (positions >= 0) & (positions < tokens.lengths[rows])
    values = np.append(tokens.values, np.uint64(0))[
        np.where(in_bounds, positions + tokens.offsets[rows], -1)
    ]
    return intervals, RaggedArray.from_lengths(values, lengths)


def _build_excerpts(batch: pa.RecordBatch, settings: PassageSettings) -> pa.RecordBatch:
    """Return the intervals with their token hashes truncated to 32 bits, which is ample for comparing two passages."""
    intervals, tokens = _extract_interval_tokens(batch, settings)
    return intervals.append_column(
        "tokens",
        RaggedArray(tokens.values.astype(np.uint32), tokens.offsets).to_binary(),
    )


def _run_bounds(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of equal values within a row."""
    run_starts = np.flatnonzero(
        np.concatenate([[True], (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])])
    )
    return run_starts, np.append(run_starts[1:], len(values)) - 1


def _hash_passages(batch: pa.RecordBatch, settings: PassageSettings) -> pa.RecordBatch:
    intervals, tokens = _extract_interval_tokens(batch, settings)
    hashes = hash_ngrams(tokens, settings.tokens)
    rows = np.repeat(np.arange(len(intervals)), hashes.lengths)
    starts = concat_ranges(intervals["first"].to_numpy(), hashes.lengths)
    run_starts, run_ends = _run_bounds(hashes.values, rows)
    keys = hashes.values[run_starts].view(np.int64)
    return _build_interval_batch(
        intervals, rows[run_starts], starts[run_starts], starts[run_ends], key=keys
    )


def _find_similar_runs(
    pairs: pa.RecordBatch, settings: PassageSettings
) -> pa.RecordBatch:
    tokens = RaggedArray.from_binary(pairs["tokens"], np.uint32)
    passage_length = settings.tokens
    token_arrays = (
        tokens.values,
        RaggedArray.from_binary(pairs["source_tokens"], np.uint32).values,
    )
    passage_counts = tokens.lengths - passage_length + 1
    rows = np.repeat(np.arange(len(pairs)), passage_counts)
    positions = concat_ranges(tokens.offsets[:-1], passage_counts)
    is_identical = windows.are_identical(*token_arrays, positions, passage_length)
    similarity = np.ones(len(positions))
    similarity[~is_identical] = windows.jaccard(
        *token_arrays, positions[~is_identical], passage_length
    )

    run_starts, run_ends = _run_bounds(
        is_identical + 2 * (similarity >= settings.min_similarity), rows
    )
    max_similarity = np.maximum.reduceat(similarity, run_starts)
    run_starts, run_ends, max_similarity = (
        values[max_similarity >= settings.min_similarity]
        for values in (run_starts, run_ends, max_similarity)
    )
    starts = concat_ranges(pairs["first"].to_numpy(), passage_counts)
    leading_unmatched = windows.shared_token_mask(
        *token_arrays, positions[run_starts], passage_length
    ).argmax(axis=1)
    trailing_unmatched = windows.shared_token_mask(
        *token_arrays, positions[run_ends], passage_length
    )[:, ::-1].argmax(axis=1)
    extra_columns = {
        "start": (starts[run_starts] + leading_unmatched).astype(np.int32),
        "end": (starts[run_ends] + settings.min_words - trailing_unmatched).astype(
            np.int32
        ),
        "source_id": pairs["source_id"].take(rows[run_starts]),
        "similarity": max_similarity,
        "is_identical": is_identical[run_starts],
    }
    return _build_interval_batch(
        pairs, rows[run_starts], starts[run_starts], starts[run_ends], **extra_columns
    )


def _removed_word_mask(excerpts: pa.RecordBatch, lengths: np.ndarray) -> RaggedArray:
    """Return a boolean mask per excerpt marking the words that fall within its ``cuts``."""
    is_removed = RaggedArray.from_lengths(np.zeros(lengths.sum(), bool), lengths)
    rows = np.repeat(
        np.arange(len(excerpts)),
        excerpts["cuts"].value_lengths().fill_null(0).to_numpy() // 2,
    )
    bounds = (
        excerpts["cuts"].flatten().to_numpy().reshape(-1, 2).T
        - excerpts["first"].to_numpy()[rows]
    )
    first, last = np.clip(bounds, 0, lengths[rows] - 1)
    is_removed.values[
        concat_ranges(is_removed.offsets[rows] + first, last - first + 1)
    ] = True
    return is_removed


def _explode_tokens(excerpts: pa.RecordBatch) -> pa.RecordBatch:
    tokens = RaggedArray.from_binary(excerpts["tokens"], np.uint32)
    doc_ids = np.repeat(excerpts["doc_id"].to_numpy(), tokens.lengths)
    return pa.record_batch({"doc_id": doc_ids, "token": tokens.values.astype(np.int64)})


def _assign_prefix_partitions(
    excerpts: pa.RecordBatch, order: prefixes.TokenOrder, settings: PassageSettings
) -> pa.RecordBatch:
    tokens = RaggedArray.from_binary(excerpts["tokens"], np.uint32)
    is_removed = _removed_word_mask(
        excerpts, tokens.lengths + settings.shingle_words - 1
    )
    rows, partitions, is_probe, is_indexed = prefixes.assign_prefix_partitions(
        tokens, is_removed, order, settings.tokens, settings.min_similarity
    )
    partition_keys = (
        mix64(partitions.view(np.uint64)).view(np.int64)
        ^ excerpts["key"].to_numpy()[rows]
    )
    id_columns = {name: excerpts[name].take(rows) for name in ("excerpt", "doc_id")}
    return pa.record_batch(
        {**id_columns, "part": partition_keys, "seeks": is_probe, "serves": is_indexed}
    )


def _search_tiles(
    excerpts: pa.RecordBatch, settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    tokens = RaggedArray.from_binary(excerpts["tokens"], np.uint32)
    tiles, doc_ids, firsts = (
        excerpts[name].to_numpy() for name in ("tile", "doc_id", "first")
    )
    is_removed = _removed_word_mask(
        excerpts, tokens.lengths + settings.shingle_words - 1
    )
    repeats = partners.find_additional_repeats(
        tokens, tiles, doc_ids, is_removed, settings.tokens, settings.min_similarity
    )
    for rows, source_rows, start, end, similarity in repeats:
        key_columns = {name: excerpts[name].take(rows) for name in _DOCUMENT_KEYS}
        span_columns = {
            "start": (firsts[rows] + start).astype(np.int32),
            "end": (firsts[rows] + end).astype(np.int32),
        }
        yield pa.record_batch(
            {
                **key_columns,
                **span_columns,
                "source_id": doc_ids[source_rows],
                "similarity": similarity,
            }
        )
