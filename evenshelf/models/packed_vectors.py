"""Compress sparse vectors to a few bytes per term for jobs that shuffle them repeatedly.

Term IDs are delta-encoded in ``gaps``. A TF-IDF weight is the term's IDF times a level that depends
only on the term's count, so levels are dictionary-encoded: ``levels`` holds a vector's few distinct
values and ``choices`` holds each term's index into them. Arbitrary weights are also preserved, at
the cost of one level each.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from evenshelf.operators.tfidf import Vocabulary

_PACKED_SCHEMA = "gaps binary, choices binary, levels array<double>"
_VECTORS_PER_BATCH = 1024

# Levels within this relative tolerance differ only by floating-point rounding error.
_LEVEL_TOLERANCE = 2e-15


class SparseComponents(NamedTuple):
    """Sparse vectors in coordinate (COO) format: ``row`` index, ``term`` ID and ``weight``."""

    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class VectorPacker:
    """Encoder and decoder for packed sparse vectors.

    Per-term scale ``factors`` are run-length encoded, with each run starting at the corresponding
    term ID in ``first_terms``.
    """

    first_terms: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary | None) -> "VectorPacker":
        """Create a packer for a numbered vocabulary's weights, or for arbitrary weights if None."""
        runs = []
        if vocabulary is not None:
            # Safe to collect: there are fewer than sqrt(2 * sum(df)) distinct document frequencies.
            by_idf = (
                vocabulary.with_idf().groupBy("idf").agg(F.min("number").alias("first"))
            )
            runs = sorted(by_idf.where("idf != 0").select("first", "idf").collect())
        first_terms, factors = zip((0, 1.0), *runs)
        return cls(np.array(first_terms, np.uint64), np.array(factors))

    def pack(self, term_ids_col: str, weights_col: str) -> Column:
        """Encode array columns of term IDs and weights as a packed vector."""
        return _make_batched_udf(self._pack, _PACKED_SCHEMA)(term_ids_col, weights_col)

    def dot(self, left_col: str, right_col: str) -> Column:
        """Compute the dot product of two packed vector columns."""
        return _make_batched_udf(self._dot, "double")(left_col, right_col)

    def unpack(self, packed: pa.StructArray) -> SparseComponents:
        """Decode packed vectors into their components, sorted by row and term."""
        (row, deltas), (_, level_indices) = (
            _decode_numbers(packed.field(name)) for name in ("gaps", "choices")
        )
        prefix_sums = np.cumsum(deltas)
        levels = packed.field("levels")
        term = (
            prefix_sums
            - (prefix_sums - deltas)[_compute_row_offsets(row, len(packed))[row]]
        )
        level = levels.values.to_numpy()[
            levels.offsets.to_numpy()[row] + level_indices.astype(np.int64)
        ]
        return SparseComponents(row, term, level * self._factors_of(term))

    def _pack(self, term_ids: pa.Array, weights: pa.Array) -> pa.Array:
        row = np.arange(len(term_ids)).repeat(term_ids.value_lengths().to_numpy())
        term = term_ids.flatten().to_numpy().astype(np.uint64)
        term_order = np.lexsort((term, row))
        is_row_start = np.diff(row, prepend=-1) > 0
        term = term[term_order]
        deltas = np.where(is_row_start, term, term - np.roll(term, 1))

        level = weights.flatten().to_numpy()[term_order] / self._factors_of(term)
        level_order = np.lexsort((level, row))
        level = level[level_order]
        is_new_level = is_row_start | (
            level - np.roll(level, 1) > _LEVEL_TOLERANCE * np.abs(level)
        )
        offsets = _compute_row_offsets(row[is_new_level], len(term_ids))
        level_indices = np.empty_like(term)
        level_indices[level_order] = np.cumsum(is_new_level) - 1 - offsets[row]

        levels = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), level[is_new_level]
        )
        encoded = (
            _write(values, row, len(term_ids)) for values in (deltas, level_indices)
        )
        return pa.StructArray.from_arrays(
            [*encoded, levels], ["gaps", "choices", "levels"]
        )

    def _dot(self, left_packed: pa.Array, right_packed: pa.Array) -> pa.Array:
        left = self.unpack(left_packed)
        right = self.unpack(right_packed)
        terms, column = np.unique(np.append(left.term, right.term), return_inverse=True)
        flat_indices = np.split(
            np.append(left.row, right.row) * len(terms) + column, [len(left.row)]
        )
        _, left_idx, right_idx = np.intersect1d(*flat_indices, return_indices=True)
        products = left.weight[left_idx] * right.weight[right_idx]
        return pa.array(
            np.bincount(left.row[left_idx], products, len(left_packed)), pa.float64()
        )

    def _factors_of(self, terms: np.ndarray) -> np.ndarray:
        return self.factors[np.searchsorted(self.first_terms, terms, "right") - 1]


def _make_batched_udf(
    func: Callable[[pa.Array, pa.Array], pa.Array], return_type: str
) -> Callable:
    @arrow_udf(return_type)
    def apply_in_batches(first: pa.Array, second: pa.Array) -> pa.Array:
        batches = (
            slice(start, start + _VECTORS_PER_BATCH)
            for start in range(0, len(first), _VECTORS_PER_BATCH)
        )
        return pa.concat_arrays(
            [func(first[batch], second[batch]) for batch in batches]
        )

    return apply_in_batches


def _compute_row_offsets(row: np.ndarray, n_rows: int) -> np.ndarray:
    return np.searchsorted(row, np.arange(n_rows + 1))


def _write(values: np.ndarray, row: np.ndarray, n_rows: int) -> pa.Array:
    """Varint-encode each row's values: 7 bits per byte, high bit set on a value's last byte."""
    widths = 1 + np.searchsorted(
        128 ** np.arange(1, 10, dtype=np.uint64), values, "right"
    )
    ends = np.cumsum(widths)
    byte_positions = np.arange(widths.sum()) - (ends - widths).repeat(widths)
    data = (values.repeat(widths) >> 7 * byte_positions.astype(np.uint64)).astype(
        np.uint8
    ) & 127
    data[ends - 1] |= 128
    offsets = _compute_row_offsets(row.repeat(widths), n_rows).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), n_rows, [None, *map(pa.py_buffer, (offsets, data))]
    )


def _decode_numbers(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varints produced by ``_write`` into row indices and values."""
    data = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    ends = np.flatnonzero(data >= 128) + 1
    widths = np.diff(ends, prepend=0)
    values = (data[ends - 1] & 127).astype(np.uint64)
    for offset_from_end in range(2, widths.max(initial=0) + 1):
        pending = np.flatnonzero(widths >= offset_from_end)
        values[pending] = values[pending] << 7 | data[ends[pending] - offset_from_end]
    row_ends = np.searchsorted(
        ends, np.cumsum(pc.binary_length(encoded).to_numpy()), "right"
    )
    return np.arange(len(encoded)).repeat(np.diff(row_ends, prepend=0)), values
