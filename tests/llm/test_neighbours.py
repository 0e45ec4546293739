"""Test approximate nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from tablewright.llm import jobs
from tablewright.llm.neighbours import IndexSettings, build_index
from tests.helpers import assert_same_rows, read_pandas

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def recall(results_df, ids: np.ndarray, vectors: np.ndarray, query_ids) -> float:
    """Validate the scores and ranking of the search results, then return recall@10."""
    by_query = results_df.toPandas().groupby("query_id")
    index_by_id = {vec_id: n for n, vec_id in enumerate(ids)}
    hits = 0
    assert set(by_query.groups) == set(query_ids)
    for query_id, neighbours in by_query:
        neighbours = neighbours.sort_values("rank")
        distances = np.linalg.norm(
            vectors.astype(float) - vectors[index_by_id[query_id]], axis=1
        )
        assert list(neighbours["rank"]) == list(range(1, 11)) and query_id not in set(
            neighbours.vec_id
        )
        assert list(neighbours.score) == pytest.approx(
            [distances[index_by_id[vec_id]] for vec_id in neighbours.vec_id], rel=1e-14
        )
        assert list(zip(neighbours.score, neighbours.vec_id)) == sorted(
            set(zip(neighbours.score, neighbours.vec_id))
        )
        expected_ids = [
            vec_id for vec_id in ids[np.lexsort((ids, distances))] if vec_id != query_id
        ][:10]
        hits += len(set(expected_ids) & set(neighbours.vec_id))
    return hits / (10 * len(query_ids))


def test_job_achieves_high_recall(spark, medium_data):
    embeddings = read_pandas(medium_data, "embeddings")
    ids = embeddings.vec_id.to_numpy()
    results_df = jobs.find_neighbours(spark, medium_data, query_every=5)
    assert (
        recall(results_df, ids, np.stack(embeddings.embedding), ids[ids % 5 == 0])
        >= 0.95
    )


def test_handles_many_shards_and_heavily_duplicated_vector(table):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 24))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.3, (3000, 24)
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    embeddings = table(EMBEDDINGS_SCHEMA, *enumerate(vectors.tolist()))
    index = build_index(embeddings, IndexSettings(shard_rows=50, sample_rows=300))
    shard_sizes = index.vectors.groupBy("shard").count().toPandas()["count"]
    assert len(shard_sizes) > 30 and shard_sizes.max() < 120
    results_df = index.search(embeddings.filter("vec_id % 20 = 0"))
    assert recall(results_df, np.arange(3000), vectors, range(0, 3000, 20)) >= 0.95
    assert_same_rows(
        results_df.filter("query_id = 2940").select("vec_id", "score"),
        [(3 * n, 0.0) for n in range(10)],
    )


def test_reported_recall_matches_brute_force(table):
    vectors = np.random.default_rng(2).normal(size=(500, 24)).astype(np.float32)
    embeddings = table(EMBEDDINGS_SCHEMA, *enumerate(vectors.tolist()))
    low_confidence_index = build_index(embeddings, IndexSettings(confidence=0.3))
    queries = embeddings.filter("vec_id < 30")
    expected_recall = recall(
        low_confidence_index.search(queries), np.arange(500), vectors, range(30)
    )
    assert expected_recall < 0.9 and low_confidence_index.recall(
        queries
    ) == pytest.approx(expected_recall)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(table):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        (0, [1, 1]),
        (2, [1, 4]),
        (1, [4, 1]),
        (1, [4, 1]),
        (3, [1, 1]),
        (None, [1, 2]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = table(EMBEDDINGS_SCHEMA, *rows).selectExpr(
        "*", "'own' AS shard", "'own' AS score", "'own' AS x"
    )
    results_df = build_index(embeddings).search(
        embeddings.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_same_rows(results_df, [(0, 1, 3, 0.0), (0, 2, 1, 3.0), (0, 3, 2, 3.0)])


def test_empty_index_returns_no_rows(table):
    assert (
        build_index(table(EMBEDDINGS_SCHEMA))
        .search(table(EMBEDDINGS_SCHEMA, (0, [1.0])))
        .count()
        == 0
    )
