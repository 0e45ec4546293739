"""Plan the comparisons remaining in a star of MinHash buckets after each member is compared with the pivot.

Residual members are those outside a star's largest connected component. Comparing each with every other
member is quadratic, and templated pages can produce millions of them. For stars with many residual members,
exclusive shingles (those found in only one member) are counted first. These add to every union but to no
intersection, so they bound Jaccard similarity and can prune pairs without false negatives:

- A member is dropped if it has too many exclusive shingles to match even the star's smallest set.
- A residual member is marked distant if its exclusive shingles exceed half the difference allowed between
  matching sets. Two distant members cannot match, so they are never paired.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.functions.sql import aliased_columns
from tablewright.llm.batches import map_texts
from tablewright.llm.columns import broadcast_if_small
from tablewright.llm.kernels.ragged import RaggedArray
from tablewright.operators.joins import join_group_stats
from tablewright.workspace import Store

# Each block is replicated across several tiles; larger blocks mean less replication.
_LOAD_PER_BLOCK = 8

# Member kinds, in block numbering order.
_BLOCK_KINDS = _CLOSE, _DISTANT, _MAIN = range(3)


def build_residual_tiles(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, store: Store
) -> DataFrame | None:
    """Return bounded-size tiles covering all remaining candidate pairs, or None if there are no residual members.

    Args:
        members: one row per star member, with its ``pivot``, ``doc_id``, ``load`` and component ``label``.
        shingle_sets: the ``shingles`` of each ``doc_id``, as 64-bit hashes.
    """
    stars = store(_find_unresolved_stars(members))
    if stars.isEmpty():
        return None
    unresolved = join_group_stats(members, stars, ["pivot"])
    candidates = unresolved.filter("NOT is_crowded").selectExpr(
        "*", "false AS is_distant"
    )
    if not stars.filter("is_crowded").isEmpty():
        candidates = candidates.unionByName(
            _filter_link_candidates(
                store(unresolved.filter("is_crowded")), shingle_sets, min_percent, store
            )
        )
    kind = f"CASE WHEN label = main THEN {_MAIN} WHEN is_distant THEN {_DISTANT} ELSE {_CLOSE} END"
    return _pair_blocks(candidates.selectExpr("*", f"{kind} AS kind"), store)


def _find_unresolved_stars(members: DataFrame) -> DataFrame:
    """Return stars with multiple components, with the ``main`` label and whether the rest exceed one block."""
    components = members.groupBy("pivot", "label").agg(
        *aliased_columns(load="sum(load)")
    )
    is_crowded = f"sum(load) - max(load) > {_LOAD_PER_BLOCK}"
    aggregates = aliased_columns(
        main="max_by(label, (load, label))",
        is_crowded=is_crowded,
        num_labels="count(*)",
    )
    return (
        components.groupBy("pivot")
        .agg(*aggregates)
        .filter("num_labels > 1")
        .drop("num_labels")
    )


def _filter_link_candidates(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, store: Store
) -> DataFrame:
    """Keep members that could reach the similarity threshold, and add an ``is_distant`` flag."""
    ids = store(members.select("doc_id").distinct())
    counts = store(
        _count_exclusive_shingles(
            shingle_sets.join(broadcast_if_small(ids), "doc_id", "semi")
        )
    )
    with_counts = members.join(broadcast_if_small(counts), "doc_id")
    min_sizes = store(
        with_counts.groupBy("pivot").agg(*aliased_columns(smallest="min(shared + own)"))
    )
    is_candidate = f"100 * shared >= {min_percent} * (own + greatest(smallest, shared))"
    is_distant = f"{2 * min_percent} * own > {100 - min_percent} * shared AS is_distant"
    return store(
        join_group_stats(with_counts, min_sizes, ["pivot"])
        .filter(is_candidate)
        .selectExpr(*members.columns, is_distant)
    )


def _count_exclusive_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count exclusive (``own``) and ``shared`` shingles per id. For ids with multiple sets, ``own`` is 0."""
    exploded = map_texts(
        shingle_sets.select("doc_id", "shingles"),
        _explode_shingles,
        "doc_id bigint, shingle bigint",
        "shingles",
    )
    id_ranges = exploded.groupBy("shingle").agg(
        *aliased_columns(doc_id="min(doc_id)", last_id="max(doc_id)")
    )
    exclusive_counts = (
        id_ranges.filter("doc_id = last_id")
        .groupBy("doc_id")
        .agg(*aliased_columns(num_unique="count(*)"))
    )
    sizes = shingle_sets.groupBy("doc_id").agg(
        *aliased_columns(size="min(length(shingles)) DIV 8", num_sets="count(*)")
    )
    num_exclusive = "if(num_sets = 1, coalesce(num_unique, 0), 0)"
    return sizes.join(exclusive_counts, "doc_id", "left").select(
        "doc_id", *aliased_columns(own=num_exclusive, shared=f"size - {num_exclusive}")
    )


def _explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
    shingles = RaggedArray.from_binary(batch["shingles"], np.int64)
    return pa.record_batch(
        {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), shingles.lengths),
            "shingle": shingles.values,
        }
    )


def _pair_blocks(members: DataFrame, store: Store) -> DataFrame:
    """Build a tile for each pair of blocks in a star, unless both are distant or both are in the main component.

    Every star has at least one main block, possibly empty, so that a single residual block still gets a tile.
    """
    num_close, num_distant, num_main = (
        f"ceil(sum(if(kind = {kind}, load, 0)) / {_LOAD_PER_BLOCK})"
        for kind in _BLOCK_KINDS
    )
    block_offsets = f"array(0, {num_close}, {num_close} + {num_distant}, {num_close} + {num_distant} + greatest({num_main}, 1))"
    stars = store(members.groupBy("pivot").agg(*aliased_columns(firsts=block_offsets)))
    block = "firsts[kind] + pmod(hash(doc_id), firsts[kind + 1] - firsts[kind])"
    tile = f"least(block, other) * firsts[{len(_BLOCK_KINDS)}] + greatest(block, other)"
    return (
        join_group_stats(members, stars, ["pivot"])
        .selectExpr(
            "*",
            f"{block} AS block",
            f"explode(sequence({_CLOSE}, {_MAIN})) AS other_kind",
        )
        .filter(
            f"(kind != other_kind OR kind = {_CLOSE}) AND firsts[other_kind] < firsts[other_kind + 1]"
        )
        .selectExpr(
            "*",
            "explode(sequence(firsts[other_kind], firsts[other_kind + 1] - 1)) AS other",
        )
        .filter("other != block")
        .selectExpr("pivot", f"{tile} AS tile", "doc_id", "label")
    )
