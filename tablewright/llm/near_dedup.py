"""Near-duplicate detection using MinHash with LSH banding (Broder, 1997).

Documents with identical shingle sets are linked up front, and only the one with the smallest id goes
through LSH. The smallest id in a band bucket is its pivot, and all buckets with the same pivot form a star,
so two documents that share a bucket also share a star. Stars are compared in tiles of bounded size. Each
tile filters pairs by signature, verifies them on the full shingle sets, and emits at most one edge per member.

A large star is first split into tiles that each contain the pivot, which connects a group of true duplicates
in linear time. Members still outside the star's largest component are compared with the others in a second
pass, planned by ``build_residual_tiles``. Buckets are never truncated: every candidate pair is compared,
already connected, or proven to be below the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.sql import aliased_columns
from tablewright.llm.batches import map_groups, map_texts
from tablewright.llm.columns import broadcast_if_small, select_id_and_text
from tablewright.llm.components import connected_components
from tablewright.llm.groups import with_salted_blocks
from tablewright.llm.kernels.minhash import (
    compute_band_keys,
    merge_similar_components,
    compute_signatures,
)
from tablewright.llm.kernels.ragged import RaggedArray
from tablewright.llm.kernels.shingles import build_shingle_sets
from tablewright.llm.strays import build_residual_tiles
from tablewright.operators.joins import is_broadcastable, join_skewed, join_group_stats
from tablewright.workspace import Store, materialize, scratch_tables


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        shingle_words: the number of words per shingle.
        min_percent: the minimum Jaccard similarity, in percent, at which two documents are linked.
        bands: the number of LSH bands.
        rows_per_band: the number of MinHash values per band. With 32 bands of 6 rows, a pair with similarity
            0.8 is missed with probability 1 in 17,000, and a pair with similarity 0.85 with 1 in four million.
        tile_documents: the approximate maximum number of documents in a first-pass tile.
        tile_shingles: the same limit for shingles. Neither limit changes which candidate pairs are compared.
        seed: the random seed for the hash functions.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    rows_per_band: int = 6
    tile_documents: int = 64
    tile_shingles: int = 2**17
    seed: int = 0


def near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

    Texts are compared by their distinct shingles after ASCII lowercasing; a text shorter than one shingle
    gives a single shingle. A null text or one with no words has an empty set and no edges, and long texts
    are never truncated. Rows with the same id form one node, linked through any of their texts. A row with
    a null id has no edges and no component, and is kept. Other columns are ignored, and empty input gives
    empty output.
    """
    texts = select_id_and_text(docs)
    with scratch_tables(docs.sparkSession) as store:
        schema = (
            "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
        )
        fingerprints = store(
            map_texts(texts, partial(_fingerprint_batch, settings=settings), schema)
        )
        components = _find_components(
            texts,
            fingerprints.filter("doc_id IS NOT NULL AND n_shingles > 0"),
            settings,
            store,
        )
        labelled = _with_component_label(
            fingerprints.select("doc_id", "n_shingles"), components
        )
        return materialize(
            labelled.selectExpr(
                "doc_id",
                "n_shingles",
                "label AS component_id",
                "doc_id <=> label AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, unchanged but deduplicated on id and text."""
    id_stats = (
        near_duplicates(docs, settings)
        .groupBy("doc_id")
        .agg(*aliased_columns(kept="any(kept)", num_rows="count(*)"))
    )
    duplicate_ids = materialize(id_stats.filter("NOT kept OR num_rows > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids), docs["doc_id"].eqNullSafe(ids["doc_id"]), how
        )

    unique_docs = filter_by_ids(duplicate_ids, "anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_ids, "semi").dropDuplicates(["doc_id", "text"])
    )


def _find_components(
    texts: DataFrame,
    fingerprints: DataFrame,
    settings: NearDuplicateSettings,
    store: Store,
) -> DataFrame:
    exact_duplicates = store(
        _with_pivot(fingerprints.select("doc_id", "digest"), "digest", store)
    )
    representatives = fingerprints.join(
        broadcast_if_small(exact_duplicates), ["doc_id", "digest"], "anti"
    )
    buckets = representatives.selectExpr(
        "doc_id", "n_shingles", "explode(buckets) AS bucket"
    )
    load = f"greatest(1 / {settings.tile_documents}, n_shingles / {settings.tile_shingles})"
    stars = store(
        _with_pivot(buckets, "bucket", store)
        .selectExpr("pivot", "doc_id", f"{load} AS load")
        .distinct()
    )

    candidate_ids = store(
        stars.selectExpr("explode(array(pivot, doc_id)) AS doc_id").distinct()
    )
    candidates = texts.join(
        broadcast_if_small(candidate_ids), "doc_id", "semi"
    ).distinct()
    schema = "doc_id bigint, shingles binary, minima binary"
    shingle_sets = store(
        map_texts(candidates, partial(_shingle_batch, settings=settings), schema)
    )

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        tiles = store(tile_assignments)
        tile_docs = (
            shingle_sets.join(F.broadcast(tiles), "doc_id")
            if is_broadcastable(tiles)
            else join_skewed(tiles, shingle_sets, ["doc_id"])
        )
        return map_groups(
            tile_docs,
            ["pivot", "tile"],
            partial(_find_links_in_tile, settings=settings),
            "a bigint, b bigint",
        )

    members = with_salted_blocks(stars, ["pivot"], "doc_id", "load", store)
    pivot_tiles = members.selectExpr(
        "pivot", "block AS tile", "explode(array(pivot, doc_id)) AS doc_id"
    ).distinct()
    edges = find_edges(pivot_tiles.selectExpr("*", "doc_id AS label"))
    components = connected_components(
        edges.union(exact_duplicates.select("doc_id", "pivot")), store
    )

    split_stars = _with_component_label(
        members.filter("num_blocks > 1").select("pivot", "doc_id", "load"), components
    )
    residual_tiles = build_residual_tiles(
        split_stars, shingle_sets, settings.min_percent, store
    )
    if residual_tiles is None:
        return components
    residual_edges = store(find_edges(residual_tiles))
    return (
        components
        if residual_edges.isEmpty()
        else connected_components(components.union(residual_edges), store)
    )


def _with_pivot(df: DataFrame, key: str, store: Store) -> DataFrame:
    """Add the smallest ``doc_id`` per key as ``pivot``, and drop the pivots' own rows."""
    id_ranges = df.groupBy(key).agg(
        *aliased_columns(pivot="min(doc_id)", last="max(doc_id)")
    )
    return join_group_stats(
        df, store(id_ranges.filter("pivot < last").drop("last")), [key]
    ).filter("doc_id != pivot")


def _with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        broadcast_if_small(components).toDF("doc_id", "component"), "doc_id", "left"
    )
    return joined.selectExpr(*df.columns, "coalesce(component, doc_id) AS label")


def _compute_minhash(
    batch: pa.RecordBatch, settings: NearDuplicateSettings
) -> tuple[RaggedArray, np.ndarray]:
    shingle_sets = build_shingle_sets(batch["text"], settings.shingle_words)
    return shingle_sets, compute_signatures(
        shingle_sets, settings.bands * settings.rows_per_band, settings.seed
    )


def _fingerprint_batch(
    batch: pa.RecordBatch, settings: NearDuplicateSettings
) -> pa.RecordBatch:
    shingle_sets, signatures = _compute_minhash(batch, settings)
    offsets = np.arange(len(batch) + 1, dtype=np.int32) * settings.bands
    columns = {
        "doc_id": batch["doc_id"],
        "n_shingles": shingle_sets.lengths,
        "digest": [
            xxhash.xxh3_128_digest(shingle_sets.row(row)) for row in range(len(batch))
        ],
        "buckets": pa.ListArray.from_arrays(
            offsets, compute_band_keys(signatures, settings.bands).ravel()
        ),
    }
    return pa.record_batch(columns)


def _shingle_batch(
    batch: pa.RecordBatch, settings: NearDuplicateSettings
) -> pa.RecordBatch:
    shingle_sets, signatures = _compute_minhash(batch, settings)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "shingles": shingle_sets.to_binary(),
            "minima": [row.tobytes() for row in signatures],
        }
    )


def _find_links_in_tile(
    tile: pa.RecordBatch, settings: NearDuplicateSettings
) -> pa.RecordBatch:
    old_labels = tile["label"].to_numpy()
    signatures = RaggedArray.from_binary(tile["minima"], np.uint32).values.reshape(
        len(tile), -1
    )
    new_labels = merge_similar_components(
        old_labels,
        signatures,
        RaggedArray.from_binary(tile["shingles"], np.uint64),
        settings.min_percent,
    )
    return pa.record_batch(
        {
            "a": old_labels[old_labels != new_labels],
            "b": new_labels[old_labels != new_labels],
        }
    )
