"""Train Zstandard dictionaries on a bounded sample of a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

import zstandard
from pyspark.sql import DataFrame

from tablewright.functions.sql import quote_all

# Trainer parameters: the segment size (k) and the length of the substrings used to score segments (d).
_SEGMENT_BYTES, _SUBSTRING_BYTES = 200, 8

# The trainer requires a minimum sample count, so shorter lists are repeated. Training is skipped below the byte minimum.
_FEWEST_SAMPLES, _FEWEST_BYTES = 8, 512


def sample_chunks(
    df: DataFrame, content_col: str, chunk_bytes: int, num_chunks: int
) -> DataFrame:
    """Split a binary column into chunks and sample the ``num_chunks`` with the lowest hashes, at any offset.

    The chunk replaces the original column. The sample does not depend on partitioning or file layout.
    """
    other_cols = quote_all(name for name in df.columns if name != content_col)
    offsets = df.selectExpr(
        "*",
        f"explode(sequence(1, greatest(length({content_col}), 1), {chunk_bytes})) AS start",
    )
    chunks = offsets.selectExpr(
        *other_cols, f"substring({content_col}, start, {chunk_bytes}) AS {content_col}"
    )
    hashed_chunks = chunks.selectExpr(
        "*", f"xxhash64({', '.join([*other_cols, content_col])}) AS draw"
    )
    return hashed_chunks.orderBy("draw").limit(num_chunks).drop("draw")


def train_dictionary(samples: Sequence[bytes], size: int, level: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes. Return empty bytes if ``size`` or the samples are too small."""
    samples = [bytes(sample) for sample in samples if sample]
    if min(size, sum(map(len, samples))) < _FEWEST_BYTES:
        return b""
    repeated_samples = samples * -(-_FEWEST_SAMPLES // len(samples))
    # By default the trainer holds out 25% of the samples, and crashes if the training split is only a few bytes.
    options = {
        "k": _SEGMENT_BYTES,
        "d": _SUBSTRING_BYTES,
        "split_point": 1.0,
        "level": level,
    }
    return zstandard.train_dictionary(size, repeated_samples, **options).as_bytes()


def make_compressor(
    dictionary: bytes, level: int, **frame_options: bool
) -> zstandard.ZstdCompressor:
    """Create a compressor that emits one frame per call, using the dictionary if it is non-empty."""
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=level, dict_data=dict_data, **frame_options)
