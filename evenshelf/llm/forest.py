"""Candidate pairs from an LSH forest (Bawa, Condie and Ganesan, 2005), stored as sorted rows.

Each tree sorts all sets by its own few MinHash values, so a key prefix identifies a contiguous
bucket. The prefix is extended until the bucket fits in a leaf: short where the corpus is sparse,
long where it is dense. A set's candidates are the other sets in its leaf and its two neighbours in
sort order, which include its longest prefix match. The number of pairs is therefore linear in the
row count regardless of group size, and range partitioning spreads even a hot key over many tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode, substring
from pyspark.sql.pandas.types import from_arrow_schema

from evenshelf.llm.ragged import Ragged
from evenshelf.llm.shingles import compute_minhash_signatures
from evenshelf.scratch import store_table

N_TREES = 16
MIN_DEPTH = 2
MAX_DEPTH = 8
MAX_LEAF_SIZE = 8

_N_HASHES = N_TREES * MAX_DEPTH
_KEY_BYTES = 2 * MAX_DEPTH
_PROBE_STDDEVS = 5
_LOW_BIT_OF_PAIRS = np.uint64(0x5555555555555555)
_SORT_COLUMNS = ("tree", "key", "source")

# A row is either a candidate pair (target and depth are set) or an entry at a partition boundary.
_CANDIDATE_SCHEMA = pa.schema(
    {
        "source": pa.int64(),
        "target": pa.int64(),
        "depth": pa.int64(),
        "tree": pa.int32(),
        "key": pa.binary(),
        "probe": pa.binary(),
    }
)


def sketch(sets: Ragged) -> dict[str, pa.Array]:
    """Compute each set's ``signature`` (all tree keys) and ``probe`` (two bits per MinHash)."""
    minhashes = compute_minhash_signatures(sets, _N_HASHES)
    low_bits = np.stack([minhashes & 1, minhashes >> 1 & 1], axis=2).reshape(
        len(minhashes), -1
    )
    return {
        "signature": _as_binary(minhashes),
        "probe": _as_binary(np.packbits(low_bits, axis=1)),
    }


def find_candidate_pairs(sketches: DataFrame, threshold: float) -> DataFrame:
    """Find (``source``, ``target``) pairs from rows of ``doc_id``, ``signature`` and ``probe``.

    A pair is dropped if its probe similarity is over five standard deviations below ``threshold``.
    Each pair appears once per tree that finds it. ``depth`` is the common prefix length if the two
    rows are adjacent, and 0 otherwise.
    """
    # The low two bits of different MinHash values collide with probability 1/4.
    match_prob = threshold + (1 - threshold) / 4
    stddev = math.sqrt(_N_HASHES * match_prob * (1 - match_prob))
    max_mismatches = _N_HASHES * (1 - match_prob) + _PROBE_STDDEVS * stddev

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scan_sorted_partition(batches, max_mismatches)

    keys = (
        substring("signature", 1 + tree * _KEY_BYTES, _KEY_BYTES)
        for tree in range(N_TREES)
    )
    entries = sketches.select(
        col("doc_id").alias("source"),
        posexplode(array(*keys)).alias("tree", "key"),
        "probe",
    )
    schema = from_arrow_schema(_CANDIDATE_SCHEMA)
    sorted_entries = entries.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    candidates = store_table(
        sorted_entries.mapInArrow(scan_partition, schema), "forest"
    )

    # Rescan the first and last leaf of each partition to find pairs that span partition boundaries.
    boundary_entries = candidates.where(col("target").isNull()).select(*entries.columns)
    boundary_candidates = (
        boundary_entries.repartition("tree")
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(scan_partition, schema)
    )
    pairs = candidates.unionByName(boundary_candidates).where(
        col("source") != col("target")
    )
    return pairs.select("source", "target", "depth")


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch], max_mismatches: float
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs within a sorted partition, followed by its boundary entries."""
    head, tail = [], []
    for batch in batches:
        entries = pa.concat_batches([*tail, batch])
        yield _pairs(entries, max_mismatches)
        head = [pa.concat_batches([*head, batch[:MAX_LEAF_SIZE]])[:MAX_LEAF_SIZE]]
        tail = [entries[-MAX_LEAF_SIZE:]]
    for boundary in head + tail:
        yield _build_candidate_batch(
            **dict(zip(boundary.column_names, boundary.columns))
        )


def _pairs(entries: pa.RecordBatch, max_mismatches: float) -> pa.RecordBatch:
    paths = np.column_stack(
        [entries["tree"].to_numpy(), _as_matrix(entries["key"], np.uint16)]
    )
    left, right, depth = find_neighbour_pairs(paths)
    probes = _as_matrix(entries["probe"], np.uint64)
    diff_bits = probes[left] ^ probes[right]
    n_mismatches = np.bitwise_count(
        (diff_bits | diff_bits >> 1) & _LOW_BIT_OF_PAIRS
    ).sum(axis=1)
    similar = np.flatnonzero(n_mismatches <= max_mismatches)
    ids = entries["source"]
    return _build_candidate_batch(
        source=ids.take(left[similar]),
        target=ids.take(right[similar]),
        depth=depth[similar],
    )


def _build_candidate_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    n_rows = len(columns["source"])
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type))
        for field in _CANDIDATE_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_CANDIDATE_SCHEMA)


def find_neighbour_pairs(paths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return both row indices and the depth of each candidate pair in sorted (tree, key) rows."""
    next_prefix_len = (
        np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
    )
    bucket_sizes = np.zeros((MAX_DEPTH + 1, len(paths)), np.int64)
    for depth in range(MIN_DEPTH, MAX_DEPTH + 1):
        bucket_ids = np.append(0, np.cumsum(next_prefix_len < depth))
        bucket_sizes[depth] = np.bincount(bucket_ids)[bucket_ids]

    left = np.flatnonzero(next_prefix_len >= MIN_DEPTH)
    prefix_len = next_prefix_len[left]
    pairs = [(left, left + 1, prefix_len)]
    for distance in range(2, MAX_LEAF_SIZE):
        in_bounds = left + distance < len(paths)
        left = left[in_bounds]
        prefix_len = np.minimum(
            prefix_len[in_bounds], next_prefix_len[left + distance - 1]
        )
        same_leaf = (prefix_len >= MIN_DEPTH) & (
            bucket_sizes[prefix_len, left] <= MAX_LEAF_SIZE
        )
        left = left[same_leaf]
        prefix_len = prefix_len[same_leaf]
        pairs.append((left, left + distance, np.zeros_like(prefix_len)))
    return tuple(np.concatenate(column) for column in zip(*pairs))


def _as_binary(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return Ragged(matrix.ravel(), offsets).to_binary().cast(pa.binary())


def _as_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    return Ragged.of_bytes(values).values.view(dtype).reshape(len(values), -1)
