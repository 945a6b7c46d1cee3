"""Word shingle sets, MinHash signatures and exact intersection sizes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenshelf.llm.hashing import mix64
from evenshelf.llm.ragged import Ragged
from evenshelf.llm.words import split_words

_ROLLING_HASH_MULTIPLIER = np.uint64(0x100000001B3)
_MAX_CELLS_PER_BATCH = 4 << 20


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Only ASCII letters are lowercased. A text with fewer words yields a single shingle, and a text
    with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts)).hashes()
    n_words = len(words.values)
    words_remaining = np.repeat(words.bounds[1:], words.lengths) - np.arange(n_words)
    padded = np.append(words.values, np.zeros(shingle_size, np.uint64))
    hashes = np.zeros(n_words, np.uint64)
    for offset in range(shingle_size):
        hashes *= _ROLLING_HASH_MULTIPLIER
        hashes += padded[offset : offset + n_words] * (words_remaining > offset)
    is_shingle = words_remaining >= shingle_size
    is_shingle[words.starts] = True
    return Ragged(mix64(hashes), words.bounds).where(is_shingle).as_sets()


def compute_minhash_signatures(sets: Ragged, n_hashes: int) -> np.ndarray:
    """Return a row of 16-bit MinHash values per set. Their match rate estimates Jaccard similarity."""
    multipliers = mix64(np.arange(n_hashes)).astype(np.uint32) | np.uint32(1)
    members = sets.values.astype(np.uint32)
    starts = sets.starts
    is_non_empty = sets.lengths > 0
    permuted = np.empty_like(members)
    min_hashes = np.zeros((len(is_non_empty), n_hashes), np.uint32)
    for i, multiplier in enumerate(multipliers):
        np.multiply(members, multiplier, out=permuted)
        min_hashes[is_non_empty, i] = np.minimum.reduceat(permuted, starts)
    return mix64(min_hashes).astype(np.uint16)


def compute_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for a block of sets."""
    _, shingle_ids, doc_freq = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = (doc_freq > 1)[shingle_ids]
    rows = sets.row_numbers()[is_shared]
    columns = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]

    n_rows = len(sets.lengths)
    n_columns = np.count_nonzero(doc_freq > 1)
    sizes = np.zeros((n_rows, n_rows), np.int64)
    batch_width = _MAX_CELLS_PER_BATCH // max(n_rows, 1)
    for start in range(0, n_columns, batch_width):
        in_batch = (columns >= start) & (columns < start + batch_width)
        incidence = np.zeros((n_rows, min(batch_width, n_columns - start)), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(sizes, sets.lengths)
    return sizes
