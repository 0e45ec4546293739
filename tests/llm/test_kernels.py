"""Test the executor-side array kernels and the min-cost flow solver against brute-force references."""

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import dictionaries, flow, tokens
from tablewright.llm.kernels import minhash, windows
from tablewright.llm.kernels.kdtree import KdTree
from tablewright.llm.kernels.projected_search import (
    GaussianProjection,
    VectorShard,
    chi_square_quantile,
)
from tablewright.llm.kernels.ragged import RaggedArray
from tablewright.llm.kernels.shingles import build_shingle_sets, hash_words
from tests.llm.helpers import (
    replace_words,
    lowercase_words,
    generate_random_text,
    shingles,
)

FRAGMENTS = [
    "a",
    "A",
    "É",
    "é",
    "\x00",
    "longerthan8",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)
NO_DEADLINE = settings(deadline=None)


@NO_DEADLINE
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(pa.array(["cut off", *texts])[1:])
    assert list(hashes.lengths) == [len(lowercase_words(text)) for text in texts]
    pairs = set(
        zip(
            hashes.values.tolist(),
            (word for text in texts for word in lowercase_words(text)),
        )
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@NO_DEADLINE
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    shingle_sets = build_shingle_sets(pa.array(texts), width)
    for a, b in itertools.product(range(len(texts)), repeat=2):
        assert np.isin(shingle_sets.row(a), shingle_sets.row(b)).sum() == len(
            shingles(texts[a], width) & shingles(texts[b], width)
        )


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [
        generate_random_text(0, 300),
        replace_words(generate_random_text(0, 300), *range(10, 300, 30)),
    ]
    signature_a, signature_b = minhash.compute_signatures(
        build_shingle_sets(pa.array(texts), 3), 4000, seed=0
    )
    a, b = (shingles(text, 3) for text in texts)
    assert (signature_a == signature_b).mean() == pytest.approx(
        len(a & b) / len(a | b), abs=0.02
    )


@NO_DEADLINE
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=30), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_compact_windows_cover_each_passage_once_and_locate_its_min_hash(rows, length):
    hashes = RaggedArray.from_lengths(
        np.array(sum(rows, []), np.uint64) << 32, np.array([len(row) for row in rows])
    )
    actual = [
        (start, centre)
        for centre, first, last in zip(*windows.compact_windows(hashes, length))
        for start in range(first, last + 1)
    ]
    expected_starts = [
        start
        for low, high in itertools.pairwise(hashes.offsets)
        for start in range(low, high - length + 1)
    ]
    assert [start for start, _ in actual] == expected_starts
    for start, centre in actual:
        assert start <= centre < start + length
        assert hashes.values[centre] == hashes.values[start : start + length].min()


@pytest.mark.parametrize("highest", [1, 2**64])
def test_window_count_is_bounded_even_for_identical_tokens(highest):
    values = np.random.default_rng(0).integers(highest, size=100_000, dtype=np.uint64)
    centres, _, _ = windows.compact_windows(
        RaggedArray.from_lengths(values, np.array([len(values)])), 46
    )
    assert len(centres) < 2.2 * len(values) / 47


def test_passage_similarity_matches_set_jaccard():
    left, right = np.random.default_rng(0).integers(12, size=(2, 50))
    set_pairs = [
        (set(left[start : start + 8]), set(right[start : start + 8]))
        for start in range(43)
    ]
    assert list(windows.jaccard(left, right, np.arange(43), 8)) == [
        len(a & b) / len(a | b) for a, b in set_pairs
    ]


def test_kd_tree_yields_each_point_once_in_distance_order():
    points = np.random.default_rng(0).integers(9, size=(1000, 3)).astype(float)
    rows, distances = map(
        np.concatenate, zip(*KdTree(points, 6).nearest_first(np.array([1.5, 7, 4])))
    )
    assert sorted(rows) == list(range(1000))
    assert (
        list(distances)
        == list(((points[rows] - [1.5, 7, 4]) ** 2).sum(axis=1))
        == sorted(distances)
    )


def test_sampled_kd_tree_lower_bounds_hold_for_unseen_points():
    sample, unseen = np.random.default_rng(0).normal(size=(2, 300, 3))
    tree = KdTree(sample, 4, is_sample=True)
    assert (
        tree.leaf_bounds(unseen[0])[tree.leaf_of(unseen)]
        <= ((unseen - unseen[0]) ** 2).sum(axis=1)
    ).all()


@pytest.mark.parametrize(
    "probability, degrees, tabulated",
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles(probability, degrees, tabulated):
    assert chi_square_quantile(probability, degrees) == pytest.approx(
        tabulated, abs=1e-3
    )


def test_early_termination_skips_most_vectors_in_clustered_data():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.05, (4000, 32)
    )
    shard = VectorShard(
        np.arange(4000), vectors, GaussianProjection.draw(32, 12, 0.98, seed=0)
    )
    ids, _ = shard.nearest(0, vectors[0], 10, np.inf)
    assert (
        len(ids) == 10 and 0 < ids.min() and ids.max() < 40 and shard.num_verified < 100
    )


@NO_DEADLINE
@given(st.lists(st.integers(0, 2), min_size=3, max_size=3), st.integers(0, 10**6))
def test_min_cost_flow_matches_brute_force_optimum(supplies, seed):
    rng = np.random.default_rng(seed)
    costs = rng.integers(9, size=(3, 3))
    capacities = rng.multinomial(6, [1 / 3] * 3)
    flows = flow.min_cost_flow(supplies, capacities, costs)
    unit_sources = np.repeat(range(3), supplies)
    assignments = (
        np.array(sinks, int)
        for sinks in itertools.product(range(3), repeat=len(unit_sources))
    )
    min_cost = min(
        costs[unit_sources, sinks].sum()
        for sinks in assignments
        if (np.bincount(sinks, minlength=3) <= capacities).all()
    )
    assert (
        list(flows.sum(axis=1)) == supplies
        and (flows.sum(axis=0) <= capacities).all()
        and flows.min() >= 0
    )
    assert (flows * costs).sum() == min_cost


@NO_DEADLINE
@given(
    st.lists(st.tuples(st.integers(1, 1000), st.integers(0, 2)), min_size=1),
    st.permutations([0, 1, 1, 2]),
)
def test_shards_overflow_by_at_most_one_block_and_zero_capacity_shard_stays_empty(
    blocks, shares
):
    sizes, origins = np.array(blocks).T
    capacities = -(-np.array(shares) * sizes.sum() // 4)
    flows = flow.min_cost_flow(
        np.bincount(origins, sizes, 3), capacities, 1 - np.eye(3, 4, dtype=int)
    )
    shard_sizes = np.bincount(flow.assign_blocks(sizes, origins, flows), sizes, 4)
    assert (shard_sizes <= capacities + sizes.max()).all() and shard_sizes[
        shares.index(0)
    ] == 0


@pytest.mark.parametrize(
    "samples", [[], [b""], [b"x"] * 600, [b"a"] * 7 + [bytes(range(200)) * 3]], ids=len
)
def test_degenerate_samples_produce_usable_dictionary(samples):
    assert dictionaries.make_compressor(
        dictionaries.train_dictionary(samples, 1000, 3), 3
    ).compress(b"text")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return tokens.CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


TOKENIZER_FRAGMENTS = [
    *FRAGMENTS,
    "'s",
    "'",
    "ΑΣ",
    "İ",
    "́",
    "̸",
    "<|endoftext|>",
    "12",
    "!!",
    ".",
    "=",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TOKENIZER_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    encoded = encoder.encode(pa.array(["cut off", *texts])[1:])
    for row, text in enumerate(texts):
        assert (
            list(encoded.row(row))
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_per_word_encoding_is_enabled_only_if_tokenizer_drops_whitespace(encoders):
    encoder, reference = encoders
    assert encoder.goes_by_words == (not reference.encode(" ").ids)


def test_latin1_characters_before_punctuation_match_reference_tokenizer(encoders):
    encoder, reference = encoders
    text = " ".join(
        f"a{chr(code)}{chr(suffix_code)}"
        for code in range(33, 256)
        for suffix_code in range(33, 66)
    )
    assert (
        list(encoder.encode(pa.array([text])).values)
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_full_word_cache_does_not_change_token_ids(encoders, monkeypatch):
    encoder, reference = encoders
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 2000)
    for text in (
        generate_random_text(0, 300),
        generate_random_text(1, 300),
        generate_random_text(0, 400),
    ):
        assert (
            list(encoder.encode(pa.array([text])).values)
            == reference.encode(text, add_special_tokens=False).ids
        )
