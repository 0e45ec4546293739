"""Vectorised 64-bit hashing of words and word n-grams over the raw bytes of a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.kernels.ragged import RaggedArray, concat_ranges

# SplitMix64 constants: the golden ratio increment and the two finaliser multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return the hashes of each text's whitespace-separated words, after ASCII lowercasing."""
    text_bytes, text_offsets = RaggedArray.from_binary(pc.ascii_lower(texts), np.uint8)
    in_word = np.zeros(len(text_bytes) + 2, bool)
    in_word[1:-1] = (text_bytes != 32) & (text_bytes - np.uint8(9) > 4)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(in_word[boundaries + 1])
    starts = boundaries[start_indices]
    return RaggedArray(
        _hash_spans(text_bytes, starts, boundaries[start_indices + 1] - starts),
        np.searchsorted(starts, text_offsets),
    )


def hash_ngrams(items: RaggedArray, ngram_size: int) -> RaggedArray:
    """Return the hashes of each row's n-grams. Rows shorter than ``ngram_size`` produce no hashes."""
    counts = np.maximum(items.lengths - ngram_size + 1, 0)
    num_positions = max(len(items.values) - ngram_size + 1, 0)
    rolling_hashes = np.zeros(num_positions, np.uint64)
    for offset in range(ngram_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += items.values[offset : offset + num_positions]
    return RaggedArray.from_lengths(
        mix64(rolling_hashes[concat_ranges(items.offsets[:-1], counts)]), counts
    )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A text with fewer words is padded to a single shingle, and a text with no words gives an empty set.
    """
    word_hashes = hash_words(texts)
    lengths = word_hashes.lengths
    padding = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    padded = RaggedArray.from_lengths(
        np.insert(word_hashes.values, np.repeat(word_hashes.offsets[1:], padding), 0),
        lengths + padding,
    )
    shingles = hash_ngrams(padded, shingle_size)
    for row in range(len(texts)):
        shingles.row(row).sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return RaggedArray(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.offsets),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Most words fit in one; longer ones add the hashes of their remaining chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    if len(long_spans := np.flatnonzero(lengths > 8)):
        counts = (lengths[long_spans] - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, counts)
        tail_hashes = hash_chunks(
            np.repeat(starts[long_spans], counts) + chunk_offsets,
            np.repeat(lengths[long_spans], counts) - chunk_offsets,
        )
        hashes[long_spans] = mix64(
            hashes[long_spans]
            + np.add.reduceat(tail_hashes, np.cumsum(counts) - counts)
        )
    return hashes
