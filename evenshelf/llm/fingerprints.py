"""I-Match document fingerprints with randomised lexicons.

The lexicon contains terms with mid-range inverse document frequency: common terms are not
discriminative, and rare ones are often typos. A signature hashes a document's distinct lexicon
terms in sorted order, so it is invariant to reordering and to edits outside the lexicon. Additional
signatures use random subsets of the lexicon, each unlikely to be affected by a given edit (Kolcz,
Chowdhury and Alspector, "Improved robustness of signature-based near-replica detection", 2004).
Subset sizes vary widely, so the fraction of matching signatures falls gradually as texts diverge.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    size,
    transform,
    try_divide,
    unhex,
    when,
    zip_with,
)

from evenshelf import limits
from evenshelf.llm.columns import iter_chunk_slices, unique_column_name, whole_text
from evenshelf.llm.hashing import hash_items, mix64
from evenshelf.llm.ragged import Ragged, lengths_to_offsets, lookup_positions
from evenshelf.llm.words import to_bytes_list, compute_document_frequencies, split_terms
from evenshelf.operators.skew import bloom_filter_by_key
from evenshelf.scratch import materialize, materialize_measuring

IDF_BAND = (0.2, 0.8)

# Fraction of the lexicon in each subset: the full lexicon, then from 2/3 down to 1/1000.
SUBSET_FRACTIONS = (1.0, *np.geomspace(2 / 3, 1 / 1000, 47).tolist())

_HASH_BYTES = 8


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of term hashes (column ``key``) and its row count."""

    terms: DataFrame
    n_terms: int

    @property
    def is_broadcast(self) -> bool:
        """Whether the terms fit the broadcast limit, so that fingerprinting needs no shuffle."""
        return self.n_terms * _HASH_BYTES <= limits.max_broadcast_bytes(
            self.terms.sparkSession
        )

    def fingerprint(
        self,
        docs: DataFrame,
        text_col: str = "text",
        output_col: str = "fingerprint",
        fractions: Sequence[float] = SUBSET_FRACTIONS,
    ) -> DataFrame:
        """Add ``output_col`` with one signature per subset, or 0 if the text has no term in it.

        Only lexicon terms are used, however many a text has, and texts are never truncated. Null
        texts, empty texts and any others without a lexicon term get all zeros; do not treat those
        as duplicates. Identical texts and duplicate rows get identical fingerprints, empty input
        returns no rows, and an existing ``output_col`` is replaced.

        The lexicon is broadcast if it fits the broadcast limit and joined otherwise, with identical
        results.
        """
        return self.fingerprint_each(docs, {output_col: text_col}, fractions)

    def fingerprint_each(
        self,
        docs: DataFrame,
        texts: Mapping[str, str],
        fractions: Sequence[float] = SUBSET_FRACTIONS,
    ) -> DataFrame:
        """Like ``fingerprint``, with ``texts`` mapping each output column to its text column.

        Text columns are not shuffled unless the caller uses them downstream.
        """
        if not self.is_broadcast:
            return _fingerprint_by_join(docs, self.terms, texts, fractions)
        broadcast_lexicon = self._broadcast

        def fingerprint_chunk(chunk: pa.Array) -> pa.Array:
            return _compute_signatures(
                *_index_terms(chunk), broadcast_lexicon.value, fractions
            )

        @arrow_udf("array<long>")
        def fingerprint_udf(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    fingerprint_chunk(batch[chunk_slice])
                    for chunk_slice in iter_chunk_slices(batch)
                ]
            )

        return docs.withColumns(
            {name: fingerprint_udf(whole_text(texts[name])) for name in texts}
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        keys = self.terms.toArrow()["key"].to_numpy().view(np.uint64)
        return self.terms.sparkSession.sparkContext.broadcast(np.sort(keys))


def fit_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND, text_col: str = "text"
) -> Lexicon:
    """Build a lexicon of the terms whose normalized IDF, ``ln(N / df) / ln(N)``, is in ``idf_band``.

    Both bounds are inclusive. ``N`` counts all rows, including null texts and duplicates, and texts
    are never truncated. Empty input returns an empty lexicon, and other columns are ignored.
    """
    n_docs = docs.count()
    min_doc_freq, max_doc_freq = (n_docs ** (1 - idf) for idf in reversed(idf_band))
    frequencies = compute_document_frequencies(docs, text_col, _hash_terms)
    terms = frequencies.where(col("n_docs").between(min_doc_freq, max_doc_freq)).select(
        "key"
    )
    return Lexicon(*materialize_measuring(terms, count("*")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures among subsets in which either text has a term.

    Identical fingerprints score 1, including those of two empty texts.
    """

    def count_where(predicate: Callable[[Column, Column], Column]) -> Column:
        return size(array_remove(zip_with(left, right, predicate), False))

    n_equal = count_where(lambda x, y: (x == y) & (x != 0))
    n_nonempty = count_where(lambda x, y: (x != 0) | (y != 0))
    return coalesce(try_divide(n_equal, n_nonempty), lit(1.0))


def with_similarity_to_next(
    df: DataFrame,
    order_by: Sequence[Column | str],
    fingerprint_col: str = "fingerprint",
    output_col: str = "near_next",
) -> DataFrame:
    """Add each row's ``fingerprint_similarity`` to the next row by ``order_by`` in its partition.

    Unlike a window function, this needs no shuffle. The last row of a partition gets null, ties are
    ordered arbitrarily, empty input returns no rows, and an existing ``output_col`` is replaced.
    """
    next_col = unique_column_name(df, "following")

    def append_next_fingerprint(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            yield rows[:-1].append_column(next_col, rows[fingerprint_col][1:])
            pending = [rows[-1:]]
        for last_row in pending:
            yield last_row.append_column(
                next_col, pa.nulls(1, last_row[fingerprint_col].type)
            )

    current_fp = col(fingerprint_col)
    next_fp = col(next_col)
    schema = df.withColumn(next_col, current_fp).schema.toNullable()
    paired = df.sortWithinPartitions(*order_by).mapInArrow(
        append_next_fingerprint, schema
    )
    return paired.withColumn(
        output_col,
        when(next_fp.isNotNull(), fingerprint_similarity(current_fp, next_fp)),
    ).drop(next_col)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as dot-separated hexadecimal signatures."""
    return lower(array_join(transform(fingerprint, lambda value: F.hex(value)), "."))


def _hash_terms(texts: pa.Array) -> Ragged:
    return split_terms(texts).hashes()


def _index_terms(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's terms as indices into the sorted distinct hashes, plus those hashes."""
    terms = split_terms(texts)
    hashes, indices = np.unique(
        hash_items(to_bytes_list(terms.distinct)), return_inverse=True
    )
    return terms.spread(indices.astype(np.int32)), hashes


def _compute_signatures(
    terms: Ragged, hashes: np.ndarray, lexicon: np.ndarray, fractions: Sequence[float]
) -> pa.Array:
    """Compute signatures for each row of ``_index_terms``, using terms in the sorted ``lexicon``."""
    in_lexicon = lookup_positions(lexicon, hashes) >= 0
    terms = terms.where(in_lexicon[terms.values]).as_sets()
    signatures = np.zeros((len(terms.lengths), len(fractions)), np.uint64)
    for i, fraction in enumerate(fractions):
        in_subset = mix64(hashes, i) <= np.uint64(min(int(fraction * 2**64), 2**64 - 1))
        subset_terms = terms.where(in_subset[terms.values])
        serialized = Ragged(
            hashes[subset_terms.values], subset_terms.bounds
        ).to_binary()
        signatures[:, i] = hash_items(to_bytes_list(serialized)) * (
            subset_terms.lengths > 0
        )
    offsets = lengths_to_offsets(np.full(len(signatures), len(fractions)))
    return Ragged(signatures.view(np.int64).ravel(), offsets).to_lists()


def _fingerprint_by_join(
    docs: DataFrame,
    lexicon: DataFrame,
    texts: Mapping[str, str],
    fractions: Sequence[float],
) -> DataFrame:
    """Compute signatures keyed by text digest, then join them back to ``docs`` on that digest."""

    def digest(text: Column) -> Column:
        return unhex(sha2(text, 256))

    all_texts = docs.select(
        explode(F.array(*map(whole_text, texts.values()))).alias("text")
    )
    keyed_texts = all_texts.withColumn("digest", digest(col("text")))
    signatures = materialize(
        _compute_signatures_by_chunk(keyed_texts, lexicon, fractions).distinct()
    )

    digest_cols = {
        name: unique_column_name(docs, f"digest_{i}") for i, name in enumerate(texts)
    }
    keyed_docs = docs.withColumns(
        {digest_cols[name]: digest(whole_text(texts[name])) for name in texts}
    )
    zero_fingerprint = array_repeat(lit(0).cast("long"), len(fractions))
    for name, digest_col in digest_cols.items():
        joined = keyed_docs.drop(name).join(
            signatures.toDF(digest_col, name).hint("merge"), digest_col, "left"
        )
        keyed_docs = joined.drop(digest_col).withColumn(
            name, coalesce(name, zero_fingerprint)
        )
    return keyed_docs


def _compute_signatures_by_chunk(
    keyed_texts: DataFrame, lexicon: DataFrame, fractions: Sequence[float]
) -> DataFrame:
    """Compute signatures per chunk of texts, looking up each distinct term once per chunk.

    Each chunk is packed into one row for the join. A chunk with no lexicon terms yields no rows.
    """

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                terms, hashes = _index_terms(batch["text"][chunk_slice])
                arrays = (
                    batch["digest"][chunk_slice],
                    terms.as_sets().to_lists(),
                    hashes.view(np.int64),
                )
                packed_row = [
                    pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
                ]
                yield pa.record_batch(packed_row, ["digests", "terms", "keys"])

    def fingerprint_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digests, terms, *key_lists in zip(*batch.columns):
                hashes, lexicon_keys = (
                    keys.values.to_numpy().view(np.uint64) for keys in key_lists
                )
                signatures = _compute_signatures(
                    Ragged.of_lists(terms.values),
                    hashes,
                    np.sort(lexicon_keys),
                    fractions,
                )
                yield pa.record_batch(
                    {"digest": digests.values, "signatures": signatures}
                )

    chunk_schema = "digests array<binary>, terms array<array<int>>, keys array<long>"
    chunks = materialize(
        keyed_texts.mapInArrow(pack_chunks, chunk_schema).withColumn(
            "chunk", monotonically_increasing_id()
        )
    )
    candidate_keys = bloom_filter_by_key(
        chunks.select("chunk", explode("keys").alias("key")), lexicon, "key"
    )
    matched_keys = candidate_keys.join(lexicon.hint("merge"), "key", "left_semi")
    chunk_lexicons = matched_keys.groupBy("chunk").agg(
        collect_list("key").alias("held")
    )
    chunks_with_lexicon = chunks.join(chunk_lexicons.hint("merge"), "chunk").drop(
        "chunk"
    )
    return chunks_with_lexicon.mapInArrow(
        fingerprint_chunks, "digest binary, signatures array<long>"
    )
