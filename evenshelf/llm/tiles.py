"""Tiles: shingle sets of many documents packed into one row, with exact Jaccard matching.

A tile dictionary-encodes its shingles and stores each set as delta-encoded dictionary indices.
Similar documents share most shingles, so their tile is much smaller than their texts.
"""

import zlib
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from evenshelf.llm.ragged import Ragged, lengths_to_offsets

_MAX_CELLS_PER_BATCH = 4 << 20

# For shingles shared by fewer than 1 in this many pairs, an inverted index is cheaper than matmul.
_SPARSE_PAIRS = 256


class Tile(NamedTuple):
    """Document ``ids``, their distinct ``shingles``, and ``sets`` of indices into ``shingles``."""

    ids: np.ndarray
    shingles: np.ndarray
    sets: Ragged

    @classmethod
    def of(cls, ids: np.ndarray, sets: Ragged) -> "Tile":
        """Build a tile from document IDs and their sorted sets of shingle hashes."""
        shingles, indices = np.unique(sets.values, return_inverse=True)
        return cls(ids, shingles, Ragged(indices, sets.bounds))

    @classmethod
    def unpack(cls, packed: list[bytes]) -> "Tile":
        """Deserialize a tile from the output of ``pack``."""
        ids, shingles, sizes, deltas = packed
        indices = np.cumsum(np.frombuffer(zlib.decompress(deltas), np.int32))
        sets = Ragged(indices, lengths_to_offsets(np.frombuffer(sizes, np.int32)))
        return cls(
            np.frombuffer(ids, np.int64), np.frombuffer(shingles, np.uint64), sets
        )

    def pack(self) -> list[bytes]:
        """Serialize the tile to a list of byte strings."""
        sizes = self.sets.lengths.astype(np.int32).tobytes()
        deltas = np.diff(self.sets.values, prepend=0).astype(np.int32)
        return [
            self.ids.tobytes(),
            self.shingles.tobytes(),
            sizes,
            zlib.compress(deltas, 4),
        ]

    def narrowed(self, indices: np.ndarray) -> Ragged:
        """Filter the sets to the shingles at ``indices``, reindexed in that order."""
        index_map = np.full(len(self.shingles), -1)
        index_map[indices] = np.arange(len(indices))
        reindexed = Ragged(index_map[self.sets.values], self.sets.bounds)
        return reindexed.where(reindexed.values >= 0)


def find_similarity_edges(left: Tile, right: Tile, threshold: Fraction) -> pa.Table:
    """Return ``source``/``target`` edges that span the connected components of matching documents.

    Every pair across the two tiles is compared by exact Jaccard similarity. Each document appears
    as ``source`` at most once.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.shingles, right.shingles, True, return_indices=True
    )
    overlap = _compute_intersection_sizes(
        left.narrowed(left_idx), right.narrowed(right_idx), len(left_idx)
    )
    union = left.sets.lengths[:, None] + right.sets.lengths - overlap
    rows, columns = np.nonzero(
        overlap * threshold.denominator >= union * threshold.numerator
    )
    ids, nodes = np.unique(np.append(left.ids, right.ids), return_inverse=True)
    root_ids = ids[
        _label_components(len(ids), nodes[rows], nodes[len(left.ids) + columns])
    ]
    return pa.table({"source": ids, "target": root_ids}).filter(ids != root_ids)


def _compute_intersection_sizes(
    left: Ragged, right: Ragged, n_shingles: int
) -> np.ndarray:
    """Return the pairwise intersection sizes between two lists of sets of zero-based indices."""
    overlap = np.zeros((len(left.lengths), len(right.lengths)), np.int64)
    left_counts, right_counts = (
        np.bincount(sets.values, minlength=n_shingles) for sets in (left, right)
    )
    is_dense = left_counts * right_counts * _SPARSE_PAIRS >= overlap.size

    postings = right.row_numbers()[np.argsort(right.values)]
    ends = np.cumsum(right_counts)
    for row, sparse_shingles in enumerate(left.where(~is_dense[left.values]).rows()):
        if len(sparse_shingles):
            lengths = right_counts[sparse_shingles]
            offsets = np.repeat(ends[sparse_shingles] - np.cumsum(lengths), lengths)
            np.add.at(overlap[row], postings[offsets + np.arange(len(offsets))], 1)

    columns = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = np.count_nonzero(is_dense)
    width = max(_MAX_CELLS_PER_BATCH // max(overlap.shape), 1)
    for start in range(0, n_dense, width):
        batch = columns - start, min(width, n_dense - start)
        overlap += (
            _build_indicator_matrix(left, *batch)
            @ _build_indicator_matrix(right, *batch).T
        ).astype(np.int64)
    return overlap


def _build_indicator_matrix(
    sets: Ragged, columns: np.ndarray, width: int
) -> np.ndarray:
    """Multi-hot encode each set as a row, ignoring members whose column is outside [0, width)."""
    member_columns = columns[sets.values]
    in_range = (member_columns >= 0) & (member_columns < width)
    matrix = np.zeros((len(sets.lengths), width), np.float32)
    matrix[sets.row_numbers()[in_range], member_columns[in_range]] = 1
    return matrix


def _label_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    parents = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(
            parents, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        is_unmerged = parents[sources] != parents[targets]
        sources = parents[sources[is_unmerged]]
        targets = parents[targets[is_unmerged]]
    return parents
