"""Ragged arrays: variable-length rows stored as one flat array plus offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]`` and the first offset is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: type | str) -> RaggedArray:
        """View an Arrow binary or string column as rows of ``dtype`` values. The column must not contain nulls."""
        _, offsets_buffer, data_buffer = (
            binary := column.cast(pa.large_binary())
        ).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return RaggedArray.from_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def to_binary(self) -> pa.Array:
        """Serialise the rows to an Arrow binary column, which Spark transfers much faster than numeric arrays."""
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets_buffer, data_buffer]
        )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )
