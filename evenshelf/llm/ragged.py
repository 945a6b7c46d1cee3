"""Ragged arrays stored as flat values and offsets, for vectorized NumPy operations on many texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build from the bytes of an Arrow string or binary array, which must not contain nulls."""
        binary = strings.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(values, bounds - bounds[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from an Arrow array of numeric lists, treating null lists as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.bounds[:-1][self.lengths > 0]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in sorted_rows.rows():
            row.sort()
        is_first = np.ones(len(self.values), bool)
        is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.starts] = True
        return sorted_rows.where(is_first)

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be integers or booleans."""
        return np.diff(lengths_to_offsets(self.values)[self.bounds])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lookup_positions(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(keys.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)
