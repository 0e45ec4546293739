"""Test near-duplicate components against a brute-force all-pairs comparison."""

import itertools
import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tablewright.llm import jobs, jobs_sql, near_dedup
from tablewright.llm.components import connected_components
from tablewright.llm.strays import build_residual_tiles
from tablewright.workspace import materialize
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.helpers import (
    replace_words,
    generate_random_text,
    shingles,
    connected_component_ids,
    split_words,
)

STRICT_SETTINGS = jobs.STRICT_NEAR_DUPLICATES
TEXTS_SCHEMA = "doc_id bigint, text string"


def brute_force_near_dedup(
    texts: dict, settings: near_dedup.NearDuplicateSettings
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, settings.shingle_words) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= settings.min_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in connected_component_ids(shingle_sets, edges).items()
    ]


def test_job_matches_sql(spark, medium_data):
    assert_matches_sql(
        jobs.find_near_duplicates(spark, medium_data),
        jobs_sql.NEAR_DUPLICATE_COMPONENTS,
        medium_data,
    )


def test_threshold_is_exact_and_matches_are_transitive(table):
    words_a = split_words(generate_random_text(1, 102))
    words_b = split_words(generate_random_text(2, 102))
    chain_words = split_words(generate_random_text(3, 300))
    texts = {
        0: words_a,
        1: words_a[:87],
        2: words_b,
        3: words_b[:86],
        4: ["Two", "WORDS"],
        5: ["two\twords"],
        6: ["É"],
        7: ["é"],
    }
    texts |= {
        100 + 7 * step % 30: chain_words[6 * step : 6 * step + 100]
        for step in range(30)
    }
    texts = {doc_id: " ".join(words) for doc_id, words in texts.items()}
    expected = brute_force_near_dedup(texts, STRICT_SETTINGS)
    assert sorted(row[0] for row in expected if row[3]) == [0, 2, 3, 4, 6, 7, 100]
    assert_same_rows(
        near_dedup.near_duplicates(
            table(TEXTS_SCHEMA, *texts.items()), STRICT_SETTINGS
        ),
        expected,
    )


def test_finds_all_matches_in_hot_bucket_of_documents_just_below_threshold(
    table, as_if_large
):
    template = generate_random_text(0, 200)
    rng = random.Random(0)
    variants = [
        replace_words(template, *rng.sample(range(200), 7), mark=n) for n in range(90)
    ]
    texts = dict(
        enumerate(
            variants
            + [replace_words(text, 100, mark="twin") for text in variants[10::4]]
        )
    )
    expected = brute_force_near_dedup(texts, STRICT_SETTINGS)
    assert sum(is_kept for *_, is_kept in expected) == 90
    hot_bucket_settings = replace(
        STRICT_SETTINGS, bands=8, rows_per_band=1, tile_documents=3
    )
    assert_same_rows(
        near_dedup.near_duplicates(
            table(TEXTS_SCHEMA, *texts.items()), hot_bucket_settings
        ),
        expected,
    )


def get_planned_tile_ids(
    table, shingle_sets: list[tuple[int, set]], main_ids: range
) -> list[set]:
    """Return the document IDs in each residual tile for a single pivot, with about four members per block."""
    member_rows = [
        (-1, doc_id, 2.0, -1 if doc_id in main_ids else doc_id)
        for doc_id in dict(shingle_sets)
    ]
    shingle_rows = [
        (doc_id, np.array(sorted(shingle_set), np.int64).tobytes())
        for doc_id, shingle_set in shingle_sets
    ]
    members_df = table(
        "pivot bigint, doc_id bigint, load double, label bigint", *member_rows
    )
    tiles = defaultdict(set)
    for row in build_residual_tiles(
        members_df,
        table("doc_id bigint, shingles binary", *shingle_rows),
        85,
        materialize,
    ).collect():
        tiles[row.tile].add(row.doc_id)
    return list(tiles.values())


def make_templated_document(
    doc_id: int, num_shared: int, num_unique: int
) -> tuple[int, set]:
    return doc_id, set(range(num_shared)) | {
        1000 * (doc_id + 1) + n for n in range(num_unique)
    }


def test_template_variants_are_not_compared_with_each_other(table):
    candidate_docs = [make_templated_document(n, 100, 12) for n in range(3, 200)]
    prunable_docs = [make_templated_document(n, 100, 30) for n in range(200, 400)]
    tiles = get_planned_tile_ids(
        table,
        [make_templated_document(n, 100, 0) for n in range(3)]
        + candidate_docs
        + prunable_docs,
        range(3),
    )
    assert sorted(doc_id for tile in tiles for doc_id in tile if doc_id >= 3) == list(
        range(3, 200)
    )


def test_every_matching_pair_with_residual_document_shares_a_tile(table):
    rng = random.Random(2)
    shingle_sets = [
        make_templated_document(n, rng.randint(160, 170), rng.randint(0, 34))
        for n in range(120)
    ]
    boundary_docs = [
        make_templated_document(n, 170, num_unique)
        for n, num_unique in enumerate([15, 15, 30, 0], start=120)
    ]
    shingle_sets += [*boundary_docs, make_templated_document(123, 10, 500)]
    tiles = get_planned_tile_ids(table, shingle_sets, range(10))
    candidate_pairs = {
        pair for tile in tiles for pair in itertools.combinations(sorted(tile), 2)
    }
    all_pairs = itertools.combinations(shingle_sets, 2)
    matching_pairs = {
        (a, b)
        for (a, x), (b, y) in all_pairs
        if a < b and b >= 10 and 100 * len(x & y) >= 85 * len(x | y)
    }
    assert {(120, 121), (122, 123)} < matching_pairs <= candidate_pairs


def test_handles_edge_case_rows(odd_docs, odd_rows):
    components_df = near_dedup.near_duplicates(odd_docs)
    expected = [(1, 116, 1, True)] * 2 + [
        (2**62, 116, 1, False),
        (None, 76, None, True),
        (None, 0, None, True),
    ]
    expected += [
        (n, size, n, True)
        for n, size in [(2, 0), (3, 0), (4, 0), (5, 59_996), (6, 1), (-7, 1)]
    ]
    assert_same_rows(components_df, expected)
    deduplicated_df = near_dedup.drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text", "source"), odd_rows[1:-1])


def test_empty_input_returns_no_rows(no_docs):
    assert near_dedup.drop_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("shape", ["path", "random"])
def test_connected_components_match_reference(table, shape):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 150)
    random_edges = [tuple(rng.choices(nodes, k=2)) for _ in range(90)]
    edges = list(itertools.pairwise(nodes[:40])) if shape == "path" else random_edges
    components_df = connected_components(
        table("a bigint, b bigint", *edges, *edges[:5], (None, 3), (4, 4))
    )
    assert_same_rows(
        components_df,
        [
            pair
            for pair in connected_component_ids(nodes, edges).items()
            if pair[0] != pair[1]
        ],
    )
