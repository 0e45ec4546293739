"""Best-fit bin packing of pieces into training sequences, in bulk-synchronous steps.

Each step range-sorts the unplaced pieces together with the gaps (free space) in the open sequences, by
descending size. Assignment then reduces to bracket matching, with gaps as opening brackets and pieces as
closing ones: each piece matches the smallest gap that fits it, and when pieces compete for a gap, the
higher-ranked one takes it and the others take the next larger gaps. Matching pairs are adjacent among the rows
of equal bracket depth, and a row's depth follows from its position, so all pairs are matched in parallel.
The gap sizes are then updated for the next step.

Only the row counts per size are collected to the driver, and there are at most twice the capacity of those.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.sql import literal, aliased_columns
from tablewright.llm.columns import unique_column_name
from tablewright.operators.ordering import with_global_row_number
from tablewright.workspace import (
    Store,
    create_constant_table,
    materialize,
    scratch_tables,
)


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding each row's ``sequence_id`` and ``offset``.

    Offsets are contiguous from 0, and sequence ids are arbitrary. Rows of equal length are ranked in stored
    order, and duplicate rows are placed separately. A row with a null or non-positive length gets nulls, and
    one longer than ``capacity`` raises an error. Other columns are passed through, and empty input gives
    empty output.
    """
    key_col = unique_column_name(pieces, "_piece")
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            key_col, F.monotonically_increasing_id()
        )
    )
    too_long_error = (
        f"raise_error({literal(f'a piece is longer than {capacity} tokens')})"
    )
    sizes = keyed_pieces.filter("length > 0").select(
        *aliased_columns(
            id=key_col, size=f"if(length > {capacity}, {too_long_error}, length)"
        )
    )
    with scratch_tables(pieces.sparkSession) as store:
        placements = materialize(
            _assign_placements(sizes, capacity, store).toDF(
                key_col, "sequence_id", "offset"
            )
        )
    return keyed_pieces.join(placements, key_col, "left").drop(key_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its token ``ids``, and its pieces' ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_parts = "array_sort(collect_list(struct(offset, doc_id, length, ids)))"
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(*aliased_columns(parts=sorted_parts))
    )
    token_ids = "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more))"
    return sequences.selectExpr(
        "sequence_id",
        f"{token_ids} AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def _assign_placements(pieces: DataFrame, capacity: int, store: Store) -> DataFrame:
    """Return the ``id``, ``sequence`` and ``offset`` of every piece.

    Pieces longer than half the capacity cannot share a sequence, so each opens its own, with an even id.
    Sequences opened later have odd ids. Every step places at least the longest unplaced piece, and in
    practice reduces the maximum unplaced length by half or more.
    """
    is_long = f"2 * size > {capacity}"
    placements = pieces.filter(is_long).selectExpr(
        "id", "2 * id AS sequence", "0L AS offset"
    )
    state = pieces.selectExpr(
        f"{is_long} AS is_gap",
        f"if({is_long}, 2 * id, id) AS id",
        f"if({is_long}, {capacity} - size, size) AS size",
    )
    num_opened = 0
    while True:
        gap_counts, piece_counts = Counter(), Counter()
        for is_gap, size, count in state.groupBy("is_gap", "size").count().collect():
            (gap_counts if is_gap else piece_counts)[size] = count
        if not piece_counts:
            return placements
        num_needed = _min_additional_sequences(gap_counts, piece_counts, capacity)
        new_gaps = pieces.sparkSession.range(
            num_opened, num_opened + num_needed
        ).selectExpr("true", "2 * id + 1", f"{capacity}L")
        gap_counts[capacity] += num_needed
        num_opened += num_needed
        candidates = state.filter(f"size >= {min(piece_counts)}").union(new_gaps)
        with scratch_tables(pieces.sparkSession) as step_store:
            matches = _match_pieces_to_gaps(
                candidates, _plan_bracket_matching(gap_counts, piece_counts), step_store
            )
            step_result = store(
                _fill_gaps(candidates.filter("is_gap"), matches, capacity)
            )
        placements = placements.union(
            step_result.filter("offset IS NOT NULL").select("id", "sequence", "offset")
        )
        state = step_result.filter("offset IS NULL").select("is_gap", "id", "size")


def _min_additional_sequences(
    gap_counts: Counter, piece_counts: Counter, capacity: int
) -> int:
    """Return a lower bound on the new sequences needed, given that a piece only fits a gap of at least its size."""
    excess = max_excess = 0
    for size in sorted(gap_counts | piece_counts, reverse=True):
        excess += size * (piece_counts[size] - gap_counts[size])
        max_excess = max(max_excess, excess)
    return -(-max_excess // capacity)


def _slots_per_gap(gap_counts: Counter, piece_counts: Counter) -> dict[int, int]:
    """Return how many pieces a gap of each size may take in one step.

    A gap gets as many slots as are guaranteed to fit, for as long as any piece could still be without one.
    """
    max_piece_size = max(piece_counts)
    num_unassigned = piece_counts.total()
    slots = {}
    for size, count in sorted((+gap_counts).items()):
        if size >= max_piece_size and num_unassigned > 0:
            slots[size] = min(size // max_piece_size, -(-num_unassigned // count))
            num_unassigned -= slots[size] * count
        elif size < max_piece_size:
            slots[size] = 1
    return slots


def _plan_bracket_matching(
    gap_counts: Counter, piece_counts: Counter
) -> list[tuple[bool, int, int, int]]:
    """Return ``(is_gap, size, slots, shift)`` tuples, where ``shift`` converts a row's position to its bracket depth."""
    slots = _slots_per_gap(gap_counts, piece_counts)
    min_piece_size = min(piece_counts)
    plan, position, depth = [], 0, 0
    for size in sorted(slots | piece_counts, reverse=True):
        if size >= min_piece_size and size in slots:
            plan.append((True, size, slots[size], depth - position))
            position = position + slots[size] * gap_counts[size]
            depth = depth + slots[size] * gap_counts[size]
        if size in piece_counts:
            plan.append((False, size, 1, depth + position + 1))
            position = position + piece_counts[size]
            depth = depth - piece_counts[size]
    return plan


def _match_pieces_to_gaps(
    state: DataFrame, plan: list[tuple], store: Store
) -> DataFrame:
    """Return every unplaced piece with the ``sequence`` of its matched gap, or null if it has none.

    The window is partitioned by bracket depth, and each depth has at most two rows per size.
    """
    plan_df = create_constant_table(
        state.sparkSession, plan, "is_gap boolean, size bigint, slots int, shift bigint"
    )
    brackets = state.join(F.broadcast(plan_df), ["is_gap", "size"]).selectExpr(
        "is_gap", "size", "shift", "explode(array_repeat(id, slots)) AS id"
    )
    ordered = with_global_row_number(
        brackets, [F.desc("size"), F.desc("is_gap"), "id"], "position", store
    )
    matched_gap_id = "lag(id) OVER (PARTITION BY shift + if(is_gap, position, -position) ORDER BY position)"
    return ordered.selectExpr(
        "is_gap", "id", "size", f"{matched_gap_id} AS sequence"
    ).filter("NOT is_gap")


def _fill_gaps(gaps: DataFrame, pieces: DataFrame, capacity: int) -> DataFrame:
    """Compute the ``offset`` of each matched piece and the remaining ``size`` of each gap."""
    combined = pieces.union(gaps.selectExpr("is_gap", "id", "size", "id AS sequence"))
    # Give each unmatched piece its own partition key; otherwise the null sequence would skew them into one task.
    window_spec = (
        "PARTITION BY coalesce(sequence, -1 - id) ORDER BY is_gap DESC, size DESC, id"
    )
    free_space = "sum(if(is_gap, size, -size))"
    with_free_space = combined.selectExpr(
        "*",
        f"{free_space} OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS room_after",
        f"{free_space} OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS room_left",
    )
    return with_free_space.filter("NOT is_gap OR room_left > 0").selectExpr(
        "is_gap",
        "id",
        "sequence",
        f"if(is_gap OR sequence IS NULL, NULL, {capacity} - room_after - size) AS offset",
        "if(is_gap, room_left, size) AS size",
    )
