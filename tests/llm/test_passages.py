"""Test passage deduplication against a brute-force search of all 50-word windows."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewright.llm import jobs, passages
from tablewright.llm.kernels import partners, prefixes
from tablewright.llm.kernels.ragged import RaggedArray
from tablewright.llm.passages import remove_repeated_passages
from tests.helpers import assert_same_rows, read_pandas
from tests.llm.helpers import (
    replace_words,
    lowercase_words,
    generate_random_text,
    split_words,
)

TEXTS_SCHEMA = "doc_id bigint, text string"


def find_duplicate_words(texts: dict, ngram_size: int) -> dict:
    """Return a mask per document of the words in n-grams that also occur in a document with a smaller ID."""
    first_doc_by_ngram, masks = {}, {}
    for doc_id in sorted(texts):
        words = lowercase_words(texts[doc_id])
        masks[doc_id] = np.zeros(len(words), bool)
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    hash(tuple(words[start : start + ngram_size])), doc_id
                )
                != doc_id
            ):
                masks[doc_id][start : start + ngram_size] = True
    return masks


def find_near_duplicate_words(texts: dict) -> set:
    """Return the (doc_id, position) of each word to remove, comparing every passage with all those in earlier documents."""
    inverted_index, removed = defaultdict(list), set()
    for doc_id in sorted(texts):
        words = lowercase_words(texts[doc_id])
        shingles = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        shingle_sets = [
            frozenset(shingles[start : start + 46]) for start in range(len(words) - 49)
        ]
        mask = np.zeros(len(words), int)
        for start, current in enumerate(shingle_sets):
            for candidate, overlap in Counter(
                candidate
                for shingle in current
                for candidate in inverted_index[shingle]
            ).items():
                if overlap / (len(current) + len(candidate) - overlap) >= 0.8:
                    shared_positions = [
                        position
                        for position in range(start, start + 46)
                        if shingles[position] in candidate
                    ]
                    mask[shared_positions[0] : shared_positions[-1] + 5] = 1
        for start, end in np.flatnonzero(np.diff(mask, prepend=0, append=0)).reshape(
            -1, 2
        ):
            removed.update(
                (doc_id, position)
                for position in range(start, end)
                if end - start >= 50
            )
        for current in shingle_sets:
            if current not in inverted_index[min(current)]:
                for shingle in current:
                    inverted_index[shingle].append(current)
    return removed


def removed_words(rows) -> set:
    return {
        (row.doc_id, position)
        for row in rows
        for span in row.spans
        for position in range(span.start, span.end)
    }


def make_quoted_and_edited_passages(num_passages: int) -> dict:
    """Generate four synthetic documents per passage: quoted fragments, a heavy edit, the original and a one-word edit."""
    bodies = []
    for seed in range(num_passages):
        words = split_words(passage := generate_random_text(seed, 60))
        quotes = [
            f"{' '.join(words[start : start + 12])} quote{start}"
            for start in range(0, 56, 8)
        ]
        bodies += [
            " ".join(quotes),
            replace_words(passage, *range(0, 60, 12)),
            passage,
            replace_words(passage, 20 + seed % 20),
        ]
    return {
        n: f"{generate_random_text(10_000 + n, 20)} {body} {generate_random_text(20_000 + n, 20)}"
        for n, body in enumerate(bodies)
    }


def assert_complete_and_sound(result_df, texts: dict) -> dict:
    """Assert that all exact duplicates are removed, removed spans are near duplicates, and other text is unchanged.

    Return the cleaned rows keyed by document ID.
    """
    in_duplicate_passage = find_duplicate_words(texts, 50)
    in_duplicate_shingle = find_duplicate_words(texts, 5)
    cleaned = {row.doc_id: row for row in result_df.collect()}
    assert cleaned.keys() == texts.keys()
    for doc_id, row in cleaned.items():
        is_removed = np.zeros(len(in_duplicate_passage[doc_id]), bool)
        for span in row.spans:
            is_removed[span.start : span.end] = True
            assert (
                span.end - span.start >= 50
                and span.source_id < doc_id
                and span.similarity >= 0.8
            )
            assert in_duplicate_shingle[doc_id][span.start : span.end].mean() > 0.9
        assert (
            is_removed[in_duplicate_passage[doc_id]].all()
            and row.removed_words == is_removed.sum()
        )
        assert split_words(row.text) == [
            word
            for word, removed in zip(split_words(texts[doc_id]), is_removed)
            if not removed
        ]
        assert row.spans or row.text == texts[doc_id]
    return cleaned


def test_job_removes_all_exact_duplicates_and_preserves_unique_text(spark, medium_data):
    texts = read_pandas(medium_data, "documents").set_index("doc_id").text.to_dict()
    cleaned = assert_complete_and_sound(
        jobs.remove_repeated_passages(spark, medium_data), texts
    )
    assert 50 < sum(bool(row.spans) for row in cleaned.values()) < 500


def test_removes_edited_passages_but_not_short_or_dissimilar_ones(table):
    passage = generate_random_text(0, 150)
    words = split_words(generate_random_text(0, 150))
    bodies = {
        0: passage,
        1: passage.upper().replace("É", "é").replace(" ", "\n "),
        2: replace_words(passage, 40, 85, 130),
        3: " ".join([*words[:45], "inserted", *words[45:90]]),
        4: " ".join(words[20:70]),
        5: " ".join(words[20:69]),
        6: replace_words(passage, *range(0, 150, 12)),
        7: f"{generate_random_text(50, 70)} {generate_random_text(50, 70)}",
    }
    texts = {
        n: f"{generate_random_text(100 + n, 30 + n)} {body} {generate_random_text(200 + n, 40)}"
        for n, body in bodies.items()
    }
    cleaned = assert_complete_and_sound(
        remove_repeated_passages(table(TEXTS_SCHEMA, *texts.items())), texts
    )
    assert [tuple(span) for n in (1, 4) for span in cleaned[n].spans] == [
        (31, 181, 0, 1.0),
        (34, 84, 0, 1.0),
    ]
    assert cleaned[2].removed_words > 120 and cleaned[3].removed_words > 80
    assert [cleaned[n].removed_words for n in (0, 5, 6, 7)] == [0] * 4


def test_detects_passage_when_all_its_shingles_occur_in_earlier_documents(
    table, as_if_large
):
    words = split_words(generate_random_text(0, 55))
    quotes = [" ".join(words[start : start + 8]) for start in range(48)]
    bodies = [*quotes, *[" ".join(words)] * 300, *["la " * 80] * 3]
    texts = {
        n: f"{generate_random_text(1000 + n, 50)} {body} {generate_random_text(2000 + n, 50)}"
        for n, body in enumerate(bodies)
    }
    cleaned = assert_complete_and_sound(
        remove_repeated_passages(table(TEXTS_SCHEMA, *texts.items())), texts
    )
    assert [cleaned[n].removed_words for n in texts] == [0] * 49 + [55] * 299 + [
        0,
        80,
        80,
    ]


@pytest.mark.parametrize("block_size", [4_096, 1])
def test_detects_edited_passage_when_earlier_documents_quote_it(
    table, monkeypatch, block_size
):
    monkeypatch.setattr(passages, "_WINDOWS_PER_BLOCK", block_size, raising=False)
    texts = make_quoted_and_edited_passages(8)
    cleaned = assert_complete_and_sound(
        remove_repeated_passages(table(TEXTS_SCHEMA, *texts.items())), texts
    )
    assert [bool(cleaned[n].spans) for n in texts] == [False, False, False, True] * 8
    assert removed_words(cleaned.values()) == find_near_duplicate_words(texts)


def test_skips_pairwise_block_search_for_windows_sharing_only_boilerplate(
    table, monkeypatch
):
    row_counts = []
    original_map_group_slices = passages.map_group_slices

    def spy_map_group_slices(tiles, *args):
        row_counts.append(tiles.count())
        return original_map_group_slices(tiles, *args)

    monkeypatch.setattr(passages, "_WINDOWS_PER_BLOCK", 16)
    monkeypatch.setattr(passages, "map_group_slices", spy_map_group_slices)
    # Synthetic data: 400 pages share boilerplate that is just too short to reach the similarity threshold.
    texts = {
        1_000
        + n: f"{generate_random_text(5_000, 43)} {generate_random_text(6_000 + n, 30)}"
        for n in range(400)
    }
    texts |= (edited_texts := make_quoted_and_edited_passages(2))
    cleaned = remove_repeated_passages(table(TEXTS_SCHEMA, *texts.items())).collect()
    assert removed_words(cleaned) == find_near_duplicate_words(edited_texts)
    assert sum(row_counts) < len(texts)


@pytest.mark.parametrize("min_similarity", [0.5, 0.8, 1.0])
def test_prefix_partitioning_colocates_all_pairs_that_extend_removed_spans(
    min_similarity,
):
    rng = np.random.default_rng(3)
    num_windows = 200
    length = 10
    lengths = rng.integers(length, 2 * length, num_windows)
    tokens = RaggedArray.from_lengths(
        rng.integers(16, size=lengths.sum(), dtype=np.uint32), lengths
    )
    is_removed = RaggedArray.from_lengths(
        rng.random(lengths.sum() + num_windows) < 0.85, lengths + 1
    )
    token_order = prefixes.TokenOrder(np.arange(0, 16, 2), rng.integers(2, 9, 8))
    rows, partitions, is_probe, is_indexed = prefixes.assign_prefix_partitions(
        tokens, is_removed, token_order, length, min_similarity
    )
    probe_matrix, index_matrix = np.zeros((2, num_windows, partitions.max() + 1))
    probe_matrix[rows, partitions], index_matrix[rows, partitions] = (
        is_probe,
        is_indexed,
    )

    probe_rows, candidate_rows = np.divmod(np.arange(num_windows**2), num_windows)
    previous = partners._InvertedIndex(
        tokens, np.zeros(num_windows, np.int64), np.arange(num_windows)
    ).previous
    starts, ends, similarity = partners.compare_windows(
        tokens, previous, probe_rows, candidate_rows, length, min_similarity
    )
    has_remaining = [
        not is_removed.row(row)[start : end + 1].all()
        for row, start, end in zip(probe_rows, starts, ends)
    ]
    extends_removal = (similarity >= min_similarity) & has_remaining
    assert (
        extends_removal.any()
        and (probe_matrix @ index_matrix.T).ravel()[extends_removal].all()
    )


def test_detects_passages_near_threshold_with_few_minhash_matches(table):
    # Synthetic data: replacing one word in 50 gives a Jaccard similarity of 41 / 51.
    texts = {
        n: replace_words(generate_random_text(n // 2, 50), *[25] * (n % 2))
        for n in range(6_000)
    }
    cleaned = remove_repeated_passages(table(TEXTS_SCHEMA, *texts.items()))
    duplicate_ids = [
        row.doc_id for row in cleaned.filter("removed_words = 50").collect()
    ]
    # Of 3,000 such pairs, 4.4 are expected to match on none of the four hash functions, and 77 on fewer than two.
    assert all(n % 2 for n in duplicate_ids) and len(duplicate_ids) >= 2_988


def test_handles_edge_case_rows(odd_docs, odd_rows):
    cleaned = remove_repeated_passages(odd_docs).select(
        "doc_id", "text", "source", "removed_words", "version"
    )
    assert_same_rows(
        cleaned,
        [(*row, 0, "own") for row in odd_rows[:-1]] + [(2**62, "", "c", 120, "own")],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
