"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablewright.llm.batches import map_texts
from tablewright.llm.columns import select_id_and_text
from tablewright.llm.kernels.ragged import RaggedArray, concat_ranges

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Size limit of the word-to-token-ids cache in each Python worker.
MAX_CACHE_BYTES = 32 * 2**20

# Larger than the default, because each distinct word is looked up only once per slice.
_SLICE_BYTES = 4 * 2**20

# Match a word of Latin-1 letters, plus trailing ASCII punctuation that cannot start a contraction or special token.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD = re.compile(f"({_LETTER}+)([!-&(-/:;=-@]{{0,4}})")
_PROBE_TEXT = (
    " Two WORDS,\tit's  3.14\r\n\nÉtß (x)\x0b\x0ca!\"#$ b%&() c*+,- d./:; e=>?@ "
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result into chunks of at most ``max_length`` tokens.

    Each output row has the ``doc_id``, the chunk index (``piece``), its ``start`` offset in the document's tokens,
    its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. No special tokens are added.

    Null or empty text produces one chunk containing only ``end_id``. Every row is encoded, so duplicate rows
    produce duplicate chunks and null ids are preserved. Other columns are ignored, and empty input gives
    empty output.

    Args:
        tokenizer_path: path to a ``tokenizers`` JSON file, which is read on the driver and broadcast to executors.
    """
    if max_length < 1:
        raise ValueError(f"a piece must hold at least one token, not {max_length}")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    tokenize = functools.partial(
        _tokenize_batch, definition=definition, max_length=max_length, end_id=end_id
    )
    return map_texts(
        select_id_and_text(docs), tokenize, PIECE_SCHEMA, slice_bytes=_SLICE_BYTES
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when doing so does not change the output.

    Caching is safe for tokenizers that drop whitespace and split between letters and punctuation, which is
    detected by encoding a probe text. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._spelling = {
            code: self._spell(chr(code))
            for code in range(256)
            if re.match(_LETTER, chr(code))
        }
        self._encode_ending = functools.lru_cache(maxsize=10_000)(self._encode_text)
        self._known_words = pa.array([], pa.string())
        self._known_ids = _to_binary_array([])
        self.goes_by_words = self._encode_text(_PROBE_TEXT) == b"".join(
            map(self._encode_word, _PROBE_TEXT.split())
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids for each text."""
        if not self.goes_by_words:
            return RaggedArray.from_binary(
                _to_binary_array(map(self._encode_text, texts.to_pylist())), np.uint32
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        word_token_ids = RaggedArray.from_binary(
            self._look_up(dict_encoded.dictionary.cast(pa.string())), np.uint32
        )
        ids = word_token_ids.take(dict_encoded.indices.to_numpy())
        return RaggedArray(ids.values, ids.offsets[words.offsets.to_numpy()])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding and caching any misses.

        The cache is stored as two Arrow arrays, which use a fifth of the memory of a dict.
        """
        word_indices = pc.index_in(self._known_words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        new_ids = _to_binary_array(
            map(self._encode_word, new_words.to_numpy(zero_copy_only=False))
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        ids = self._known_ids.take(cache_indices)
        while self._known_words.nbytes + self._known_ids.nbytes > MAX_CACHE_BYTES:
            # Evict the newest quarter, since frequent words tend to be cached early.
            num_retained = 3 * len(self._known_words) // 4
            self._known_words, self._known_ids = (
                self._known_words[:num_retained],
                self._known_ids[:num_retained],
            )
        return ids

    def _encode_word(self, word: str) -> bytes:
        """Encode one word. A run of letters needs no splitting, so it is passed directly to the tokenizer model."""
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._encode_text(word)
        tokens = self._merge(match[1].translate(self._spelling))
        return array(
            "I", [token.id for token in tokens]
        ).tobytes() + self._encode_ending(match[2])

    def _spell(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _encode_text(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


def _to_binary_array(values: Iterable[bytes]) -> pa.Array:
    return pa.array(list(values), pa.binary())


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: Broadcast) -> CachingEncoder:
    """Return a cached encoder, shared by all of a job's tasks on the same Python worker."""
    return CachingEncoder(definition.value)


def _tokenize_batch(
    batch: pa.RecordBatch, definition: Broadcast, max_length: int, end_id: int
) -> pa.RecordBatch:
    ids = _get_encoder(definition).encode(batch["text"])
    token_counts = ids.lengths + 1
    chunk_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    lengths = np.minimum(
        token_counts[doc_indices] - chunk_indices * max_length, max_length
    )
    ids_with_eos = np.insert(ids.values, ids.offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    columns = {
        "doc_id": batch["doc_id"].take(doc_indices),
        "piece": chunk_indices.astype(np.int32),
        "start": chunk_indices * max_length,
        "length": lengths,
        "ids": RaggedArray.from_lengths(ids_with_eos, lengths).to_binary(),
    }
    return pa.record_batch(columns)
