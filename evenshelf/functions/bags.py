"""Vectorized term counting and aggregation of term counts within a single task."""

import re
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

_TERM_COUNTS_SCHEMA = "n_terms int, terms array<string>, counts array<int>"
_BYTES_AT_ONCE = 4 << 20

# Multi-byte UTF-8 sequences contain no ASCII bytes, so it is safe to lowercase the text and
# replace non-word characters with spaces byte by byte.
_WORD_BYTE_TABLE = re.sub(rb"\W", b" ", bytes(range(256))).lower()


def count_text_terms(text: Column, stop_words: Collection[str]) -> Column:
    """Compute ``term_bag(extract_terms(text, stop_words))`` with a vectorized Arrow UDF."""
    excluded_tokens = ["", *stop_words]

    @arrow_udf(_TERM_COUNTS_SCHEMA)
    def count(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _BYTES_AT_ONCE)) + 1
        chunks = pairwise([0, *split_points.tolist(), len(texts)])
        return pa.concat_arrays(
            [_count(texts[start:end], excluded_tokens) for start, end in chunks]
        )

    return count(coalesce(text.cast("string"), lit("")).cast("binary"))


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum (group, ``terms``, ``counts``) rows into one per group. Buffers all batches in memory."""
    buffered = list(batches)
    if not buffered:
        return
    groups, terms, counts = map(
        pa.concat_arrays, zip(*(batch.columns for batch in buffered))
    )
    groups = groups.dictionary_encode(null_encoding="encode")
    encoded = terms.flatten().dictionary_encode(null_encoding="encode")
    group_ids = groups.indices.to_numpy().repeat(terms.value_lengths().to_numpy())
    pair_keys, inverse = np.unique(
        _encode_pair_keys(group_ids, encoded.indices.to_numpy()), return_inverse=True
    )
    sums = np.zeros(len(pair_keys), np.int64)
    np.add.at(sums, inverse, counts.flatten().to_numpy().astype(np.int64))
    merged = _group_terms_by_doc(
        pair_keys, sums, encoded.dictionary, len(groups.dictionary)
    )
    yield pa.record_batch([groups.dictionary, *merged], buffered[0].schema.names)


def _count(texts: pa.Array, excluded_tokens: list[str]) -> pa.Array:
    normalized = pa.array(
        [text.translate(_WORD_BYTE_TABLE) for text in texts.to_pylist()], pa.binary()
    )
    tokens = pc.ascii_split_whitespace(normalized.view(pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    is_excluded = pc.is_in(encoded.dictionary, pa.array(excluded_tokens, pa.string()))
    terms = encoded.dictionary.filter(pc.invert(is_excluded)).sort()
    term_ids = (
        pc.index_in(encoded.dictionary, terms)
        .fill_null(-1)
        .take(encoded.indices)
        .to_numpy()
    )
    doc_ids = tokens.value_parent_indices().to_numpy()[term_ids >= 0]
    pair_keys, counts = np.unique(
        _encode_pair_keys(doc_ids, term_ids[term_ids >= 0]), return_counts=True
    )
    n_terms = np.bincount(doc_ids, minlength=len(texts)).astype(np.int32)
    term_counts = _group_terms_by_doc(
        pair_keys, counts.astype(np.int32), terms, len(texts)
    )
    return pa.StructArray.from_arrays(
        [n_terms, *term_counts], ["n_terms", "terms", "counts"]
    )


def _encode_pair_keys(doc_ids: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    """Pack (document, term) index pairs into int64 keys that sort by document, then term."""
    return doc_ids.astype(np.int64) << 32 | term_ids


def _group_terms_by_doc(
    pair_keys: np.ndarray, counts: np.ndarray, terms: pa.Array, n_docs: int
) -> list[pa.Array]:
    """Build per-document lists of terms and counts from sorted pair keys."""
    offsets = pa.array(
        np.searchsorted(pair_keys >> 32, np.arange(n_docs + 1)), pa.int32()
    )
    columns = terms.take(pair_keys & 0xFFFFFFFF), counts
    return [pa.ListArray.from_arrays(offsets, values) for values in columns]
