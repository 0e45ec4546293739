"""Approximate Euclidean nearest neighbour search using a few stable random projections (SRS; Sun et al., 2014).

The projected space is indexed by a single kd-tree. Its top levels are fitted on a bounded sample and partition
the table into cells; the lower levels are built in the task that holds each cell. A query searches its home
cell first. The distance found there determines, via the chi-square test, which other cells it must probe.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.hashing import uniform
from tablewright.functions.sql import lookup, aliased_columns
from tablewright.llm.batches import Batches, map_batches, _unused_placeholder
from tablewright.llm.kernels.kdtree import KdTree
from tablewright.llm.kernels.projected_search import GaussianProjection, VectorShard
from tablewright.workspace import materialize, scratch_tables, get_parallelism

_IS_VALID_VECTOR = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
)
_SAMPLE_ROWS_PER_CELL = 16
_VISITS_PER_BATCH = 2**16


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building a vector index.

    Attributes:
        k: the maximum number of neighbours returned per query.
        projections: the number of dimensions of the projected space.
        confidence: the probability that a true neighbour is verified before the search stops, and therefore
            a lower bound on expected recall.
        shard_rows: the approximate number of vectors a task holds at a time. Larger cells are split into shards.
        sample_rows: the maximum sample size for fitting the top of the tree. All vectors are still indexed.
        seed: the random seed for the projection and the sample.
    """

    k: int = 10
    projections: int = 12
    confidence: float = 0.98
    shard_rows: int = 8_192
    sample_rows: int = 65_536
    seed: int = 0


@dataclass(frozen=True)
class _ShardRouter:
    """Routes queries to shards using the top levels of the kd-tree.

    Cell ``c`` owns the shards from ``first_shards[c]`` up to, but not including, ``first_shards[c + 1]``.
    """

    projection: GaussianProjection
    cells: KdTree
    first_shards: np.ndarray

    def visits(self, batches: Batches, at_home: bool) -> Batches:
        """Emit each query once for its home shard if ``at_home``, else once per other shard within its ``radius``."""
        shard_counts = np.diff(self.first_shards)
        chunk_size = max(_VISITS_PER_BATCH // int(self.first_shards[-1]), 1)
        for queries in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            projected = _to_matrix(queries["embedding"]) @ self.projection.matrix
            home_cells = self.cells.leaf_of(projected)
            rows = np.arange(len(queries))
            shards = (
                self.first_shards[home_cells]
                + queries["draw"].to_numpy() % shard_counts[home_cells]
            )
            if not at_home:
                within_radius = [
                    self.cells.leaf_bounds(point)
                    <= self.projection.reach(radius, point)
                    for point, radius in zip(projected, queries["radius"].to_numpy())
                ]
                probe_mask = np.repeat(within_radius, shard_counts, axis=1)
                probe_mask[rows, shards] = False
                rows, shards = np.nonzero(probe_mask)
            yield queries.drop_columns("draw").take(rows).append_column(
                "shard", pa.array(shards, pa.int32())
            )


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index and its query router."""

    vectors: DataFrame
    router: _ShardRouter
    k: int

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's nearest neighbours.

        Vectors with the query's own id are excluded. The score is the exact distance in double precision,
        and ties are broken by the smaller id. Queries are rows of ``vec_id`` and ``embedding``, validated
        by the same rules as indexed rows.
        """
        valid_queries = _filter_valid_vectors(queries).filter(
            f"size(embedding) = {len(self.router.projection.matrix)}"
        )
        with scratch_tables(queries.sparkSession) as store:
            unique_queries = store(_deduplicate_by_id(valid_queries))
            home_results = store(
                self._visit(
                    unique_queries.selectExpr("*", "double(NULL) AS radius"),
                    at_home=True,
                )
            )
            radii = home_results.groupBy(*aliased_columns(vec_id="query_id")).agg(
                *aliased_columns(radius=f"if(count(*) = {self.k}, max(score), NULL)")
            )
            candidates = home_results.union(
                self._visit(unique_queries.join(radii, "vec_id", "left"), at_home=False)
            )
            rank = "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)"
            ranked = candidates.selectExpr(
                "query_id", f"{rank} AS rank", "vec_id", "score"
            )
            return materialize(ranked.filter(f"rank <= {self.k}"))

    def recall(self, queries: DataFrame) -> float | None:
        """Return the fraction of true neighbours that ``search`` finds, measured against an exhaustive search."""
        exhaustive_router = replace(
            self.router, projection=replace(self.router.projection, stretch=math.inf)
        )
        approx_results = self.search(queries).selectExpr(
            "query_id", "vec_id", "1 AS is_found"
        )
        comparison = (
            replace(self, router=exhaustive_router)
            .search(queries)
            .join(approx_results, ["query_id", "vec_id"], "left")
        )
        return comparison.selectExpr("avg(coalesce(is_found, 0))").first()[0]

    def _visit(self, queries: DataFrame, at_home: bool) -> DataFrame:
        prepared_queries = queries.selectExpr(
            "vec_id",
            "embedding",
            "coalesce(radius, double('inf')) AS radius",
            "xxhash64(vec_id) AS draw",
        )
        schema = "vec_id bigint, embedding array<double>, radius double, shard int"
        routed_queries = map_batches(
            prepared_queries, partial(self.router.visits, at_home=at_home), schema
        )
        combined = routed_queries.unionByName(self.vectors, allowMissingColumns=True)
        num_partitions = min(
            int(self.router.first_shards[-1]), get_parallelism(queries.sparkSession)
        )
        partitioned = combined.selectExpr(
            "*", "int(radius IS NOT NULL) AS is_query"
        ).repartitionById(num_partitions, "shard")
        search_fn = partial(_search_shards, projection=self.router.projection, k=self.k)
        ordered = partitioned.sortWithinPartitions("shard", "is_query", "vec_id")
        return map_batches(
            ordered, search_fn, "query_id bigint, vec_id bigint, score double"
        )


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index from rows of ``vec_id`` and ``embedding``.

    A row is skipped if its id is null, or if its vector is null, empty or all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate ids are resolved by keeping the
    smallest vector. Other columns are ignored, and empty input gives an index that returns no results.

    Ties are broken by the smaller id, so only the first ``k + 1`` of any identical vectors can be returned.
    The rest are dropped, which prevents a vector with millions of duplicates from skewing a cell.
    """
    valid_vectors = _filter_valid_vectors(embeddings)
    most_common = (
        valid_vectors.groupBy(*aliased_columns(size="size(embedding)"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimensions = most_common.size if most_common else 1
    projection = GaussianProjection.draw(
        dimensions, settings.projections, settings.confidence, settings.seed
    )
    numbered = _deduplicate_by_id(
        valid_vectors.filter(f"size(embedding) = {dimensions}")
    ).selectExpr(
        "*", "row_number() OVER (PARTITION BY embedding ORDER BY vec_id) AS copy"
    )
    with scratch_tables(embeddings.sparkSession) as store:
        vectors = store(numbered.filter(f"copy <= {settings.k + 1}").drop("copy"))
        cells = _fit_cells(vectors, projection, settings)

        def assign_cells(batches: Batches) -> Batches:
            for batch in batches:
                cell_ids = cells.leaf_of(
                    _to_matrix(batch["embedding"]) @ projection.matrix
                )
                yield batch.append_column("cell", pa.array(cell_ids, pa.int32()))

        vectors_with_cell = materialize(
            map_batches(
                vectors,
                assign_cells,
                "vec_id bigint, embedding array<double>, cell int",
            )
        )
    cell_sizes = dict(vectors_with_cell.groupBy("cell").count().collect())
    shard_counts = [
        max(round(cell_sizes.get(cell, 0) / settings.shard_rows), 1)
        for cell in range(cells.num_leaves)
    ]
    shard_offsets = list(itertools.accumulate(shard_counts, initial=0))
    shard_expr = f"{lookup(shard_offsets, 'cell', 'int')} + int(pmod(xxhash64(vec_id), {lookup(shard_counts, 'cell', 'int')}))"
    router = _ShardRouter(projection, cells, np.array(shard_offsets))
    return VectorIndex(
        vectors_with_cell.selectExpr("vec_id", "embedding", f"{shard_expr} AS shard"),
        router,
        settings.k,
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    typed = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    return typed.filter(_IS_VALID_VECTOR)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(*aliased_columns(embedding="min(embedding)"))


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _fit_cells(
    vectors: DataFrame, projection: GaussianProjection, settings: IndexSettings
) -> KdTree:
    def project(batches: Batches) -> Batches:
        for batch in batches:
            projected = _to_matrix(batch["embedding"]) @ projection.matrix
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "point": [point.tobytes() for point in projected],
                }
            )

    num_rows = vectors.count()
    sampled_vectors = vectors.select(
        *aliased_columns(draw=uniform(f"{settings.seed}L", "vec_id")), "embedding"
    ).filter(f"draw * {num_rows} < {settings.sample_rows}")
    sample = (
        map_batches(sampled_vectors, project, "draw double, point binary")
        .orderBy("draw")
        .limit(settings.sample_rows)
    )
    points = np.frombuffer(b"".join(row.point for row in sample.collect())).reshape(
        -1, settings.projections
    )
    num_cells = min(
        2 * num_rows // settings.shard_rows, len(points) // _SAMPLE_ROWS_PER_CELL
    )
    return KdTree(points, max(num_cells, 1).bit_length() - 1, is_sample=True)


def _search_shards(batches: Batches, projection: GaussianProjection, k: int) -> Batches:
    """Buffer each shard's vectors, which must arrive first, then stream any number of queries against them."""
    for _, groups in itertools.groupby(
        _unused_placeholder(batches, ["shard", "is_query"]), lambda group: group[0][0]
    ):
        vector_batches, shard = [], None
        for (_, is_query), rows in groups:
            if not is_query:
                vector_batches.append(rows)
            elif vector_batches:
                if shard is None:
                    vectors = pa.concat_batches(vector_batches)
                    shard = VectorShard(
                        vectors["vec_id"].to_numpy(),
                        _to_matrix(vectors["embedding"]),
                        projection,
                    )
                yield _query_shard(shard, rows, k)


def _query_shard(shard: VectorShard, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    query_ids = queries["vec_id"].to_numpy()
    query_rows = zip(
        query_ids, _to_matrix(queries["embedding"]), queries["radius"].to_numpy()
    )
    ids, scores = zip(
        *(
            shard.nearest(query_id, query, k, radius)
            for query_id, query, radius in query_rows
        )
    )
    repeated_query_ids = np.repeat(
        query_ids, [len(neighbour_ids) for neighbour_ids in ids]
    )
    return pa.record_batch(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )
