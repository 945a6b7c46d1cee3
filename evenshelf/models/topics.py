"""Fit a latent Dirichlet allocation (LDA) topic model and compute each shelf's topic mixture.

Each pass of variational inference (Blei, Ng and Jordan, 2003) covers every book and every term.
The books are stored once, and each task pre-aggregates its books' expected topic counts
(``masses``) by term, so only partial sums are shuffled. The masses of the most common terms are
broadcast, up to the broadcast limit. The remaining terms are joined to the books that contain them,
so the vocabulary size is unbounded.
"""

from collections.abc import Collection, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from evenshelf.functions.numbers import total
from evenshelf.functions.text import STOP_WORDS
from evenshelf.operators.keyed import top_k
from evenshelf.operators.skew import TieredLookup
from evenshelf.operators.tfidf import count_terms, document_frequency
from evenshelf.scratch import materialize_measuring, store_table

BOOK_TOPIC_PRIOR = 0.1
TOPIC_TERM_PRIOR = 0.05

_INFERENCE_STEPS_PER_BOOK = 12
_COUNTS_PER_BATCH = 8192

# Sentinel index for terms that are not in the broadcast vocabulary.
_RARE_TERM_INDEX = -1

# Each row holds the topic masses of either a term (term, place) or a book (shelf_url).
_TOPIC_ALLOCATION_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "place": pa.int32(),
        "shelf_url": pa.string(),
        "masses": pa.list_(pa.float64()),
    }
)


class TopicModel(NamedTuple):
    """Top terms, per-shelf ``share`` and per-term ``masses`` of each topic, indexed from 0."""

    leading_terms: list[list[str]]
    mixes: DataFrame
    terms: DataFrame


class _Model(NamedTuple):
    """Per-topic likelihoods of the common terms, and topic sizes for normalizing the rare terms."""

    likelihoods: np.ndarray
    topic_sizes: np.ndarray

    @classmethod
    def of(cls, term_masses: DataFrame, topic_sizes: np.ndarray) -> "_Model":
        common = (
            term_masses.where(col("place") != _RARE_TERM_INDEX)
            .select("place", "masses")
            .toArrow()
        )
        masses = _to_matrix(common.sort_by("place")["masses"], len(topic_sizes))
        return cls((masses + TOPIC_TERM_PRIOR) / topic_sizes, topic_sizes)

    def for_books(self, books: pa.RecordBatch) -> np.ndarray:
        """Return the common terms' likelihoods, followed by those of each book's rare terms."""
        if "rare_masses" not in books.column_names:
            return self.likelihoods
        masses = _to_matrix(books["rare_masses"], len(self.topic_sizes))
        return np.concatenate(
            [self.likelihoods, (masses + TOPIC_TERM_PRIOR) / self.topic_sizes]
        )


def fit_topics(
    books: DataFrame,
    stop_words: Collection[str] = STOP_WORDS,
    n_topics: int = 12,
    n_leading_terms: int = 10,
    n_passes: int = 10,
    seed: int = 1,
) -> TopicModel:
    """Fit an LDA topic model on books with ``shelf_url`` and ``body`` columns.

    A term's masses allocate all of its occurrences across the topics, and a shelf's shares are the
    topic proportions of the occurrences in its books. A shelf's books are never collected into a
    single row. A shelf with no terms gets a uniform mixture.
    """
    counted = count_terms(books.select("shelf_url", "body"), "body", stop_words)
    term_counts = store_table(
        counted.withColumn("book", monotonically_increasing_id()), "bags"
    )
    initial_terms = document_frequency(term_counts).withColumn(
        "masses", array_repeat(lit(0.0), n_topics)
    )
    vocabulary = TieredLookup.of(initial_terms, ["term"], "df")
    broadcast = books.sparkSession.sparkContext.broadcast
    common = broadcast(
        vocabulary.common.select("term").toArrow()["term"].combine_chunks()
    )
    encoded_books = store_table(
        _encode_books(term_counts, common, n_topics, seed), "books"
    )

    def run_e_step(
        corpus: DataFrame, model: Broadcast | None, per_book: bool = False
    ) -> DataFrame:
        allocate = partial(_allocate_to_topics, common, model, n_topics, per_book)
        projected = corpus if per_book else corpus.drop("shelf_url")
        return projected.drop("book").mapInArrow(
            allocate, from_arrow_schema(_TOPIC_ALLOCATION_SCHEMA)
        )

    corpus, model = encoded_books, None
    for _ in range(n_passes):
        term_masses, topic_sizes = _aggregate_by_term(
            run_e_step(corpus, model), n_topics
        )
        if model is not None:
            model.destroy()
        corpus, model = encoded_books.drop("leanings"), broadcast(
            _Model.of(term_masses, topic_sizes)
        )
        if vocabulary.rare is not None:
            corpus = _with_rare_term_masses(corpus, term_masses)
    allocations = store_table(run_e_step(corpus, model, per_book=True), "masses")
    term_masses, _ = _aggregate_by_term(allocations, n_topics)
    terms = term_masses.drop("place").join(
        vocabulary.table().drop("masses").hint("merge"), "term"
    )

    shelves = term_counts.select("shelf_url").distinct()
    book_masses = allocations.where(col("term").isNull())
    by_shelf = book_masses.unionByName(shelves, allowMissingColumns=True).groupBy(
        "shelf_url"
    )
    share = coalesce(try_divide("mass", "whole"), lit(1 / n_topics))
    mixtures = (
        by_shelf.agg(_sum_topic_masses(n_topics))
        .select(
            "*",
            _sum("masses").alias("whole"),
            posexplode("masses").alias("topic", "mass"),
        )
        .select("shelf_url", "topic", share.alias("share"))
    )
    return TopicModel(
        _select_top_terms(term_masses, n_topics, n_leading_terms), mixtures, terms
    )


def _sum(array_col: str) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)


def _sum_topic_masses(n_topics: int) -> Column:
    return array(*(total(get("masses", topic)) for topic in range(n_topics))).alias(
        "masses"
    )


def _encode_books(
    term_counts: DataFrame, common: Broadcast, n_topics: int, seed: int
) -> DataFrame:
    """Encode books as term indices (``places``), ``rare_terms`` and initial topic weights.

    The indices refer to the ``common`` terms. The initial weights (``leanings``) are pseudo-random.
    """

    @arrow_udf("array<int>")
    def lookup_term_indices(terms: pa.Array) -> pa.Array:
        indices = pc.index_in(terms.flatten(), common.value).fill_null(_RARE_TERM_INDEX)
        offsets = np.append(0, np.cumsum(terms.value_lengths())).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, indices)

    draws = (
        pmod(xxhash64("terms", lit(seed), lit(topic)), 1000)
        for topic in range(n_topics)
    )
    initial_weights = array(*((draw + 1) ** 4 for draw in draws)).alias("leanings")
    rare_terms = F.filter(
        "terms", lambda _, i: get("places", i) == _RARE_TERM_INDEX
    ).alias("rare_terms")
    indexed = term_counts.where(col("n_terms") > 0).withColumn(
        "places", lookup_term_indices("terms")
    )
    return indexed.select(
        "book", "shelf_url", "places", "counts", rare_terms, initial_weights
    )


def _aggregate_by_term(
    allocations: DataFrame, n_topics: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the materialized per-term sums of ``masses`` and topic sizes including the prior."""
    summed = (
        allocations.dropna(subset="term")
        .groupBy("term", "place")
        .agg(_sum_topic_masses(n_topics))
    )
    size_exprs = (
        total(get("masses", topic) + TOPIC_TERM_PRIOR) for topic in range(n_topics)
    )
    term_masses, *topic_sizes = materialize_measuring(summed, *size_exprs)
    return term_masses, np.array(topic_sizes)


def _with_rare_term_masses(books: DataFrame, term_masses: DataFrame) -> DataFrame:
    """Add the concatenated masses of each book's rare terms. Books with none are not shuffled."""
    exploded = books.select("book", posexplode("rare_terms").alias("at", "term"))
    matched = exploded.join(
        term_masses.where(col("place") == _RARE_TERM_INDEX).hint("merge"), "term"
    )
    sorted_masses = sort_array(collect_list(struct("at", "masses")))
    rare_masses = matched.groupBy("book").agg(
        flatten(sorted_masses["masses"]).alias("rare_masses")
    )
    has_rare_terms = F.size("rare_terms") > 0
    joined = books.where(has_rare_terms).join(rare_masses.hint("merge"), "book")
    return joined.unionByName(books.where(~has_rare_terms), allowMissingColumns=True)


def _allocate_to_topics(
    common: Broadcast,
    model: Broadcast | None,
    n_topics: int,
    per_book: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Allocate one partition's term counts to topics (the E-step).

    The first pass has no ``model`` and uses each book's initial topic weights instead.
    """
    n_common = len(common.value)
    term_masses = np.zeros((n_common, n_topics))
    for books in batches:
        rare_terms = books["rare_terms"].flatten()
        term_indices = books["places"].flatten().to_numpy().astype(np.int64)
        term_indices[term_indices == _RARE_TERM_INDEX] = n_common + np.arange(
            len(rare_terms)
        )
        counts = books["counts"].flatten().to_numpy()
        book_masses = np.zeros((len(books), n_topics))
        term_masses = np.concatenate(
            [term_masses[:n_common], np.zeros((len(rare_terms), n_topics))]
        )
        topic_weights = (
            model.value.for_books(books)
            if model
            else _to_matrix(books["leanings"], n_topics)
        )
        for rows, positions, mask in _iter_padded_batches(
            books["places"].value_lengths().to_numpy()
        ):
            batch_terms = term_indices[positions]
            batch_counts = (counts[positions] * mask)[:, :, None]
            phi = (
                _infer_responsibilities(topic_weights[batch_terms], batch_counts)
                if model
                else topic_weights[rows, None]
            )
            masses = phi * (batch_counts / (phi @ np.ones((n_topics, 1))))
            flat_indices = batch_terms[:, :, None] * n_topics + np.arange(n_topics)
            np.add.at(term_masses.ravel(), flat_indices.ravel(), masses.ravel())
            if per_book:
                book_masses[rows] = masses.sum(axis=1)
        if per_book:
            yield _to_record_batch(book_masses, shelf_url=books["shelf_url"])
        yield _to_record_batch(
            term_masses[n_common:],
            term=rare_terms,
            place=np.full(len(rare_terms), _RARE_TERM_INDEX),
        )

    seen_indices = np.flatnonzero(term_masses[:n_common].any(axis=1))
    for chunk in np.array_split(
        seen_indices, len(seen_indices) // _COUNTS_PER_BATCH + 1
    ):
        yield _to_record_batch(
            term_masses[chunk], term=common.value.take(chunk), place=chunk
        )


def _iter_padded_batches(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Batch books by length, yielding row indices, padded term positions and a validity mask."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths)
    batch_ids = np.cumsum(lengths[order]) // _COUNTS_PER_BATCH + np.log2(
        lengths[order]
    ).astype(int)
    for rows in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
        offsets = np.arange(lengths[rows].max())
        mask = offsets < lengths[rows, None]
        yield rows, starts[rows, None] + offsets * mask, mask


def _infer_responsibilities(likelihoods: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return unnormalized topic responsibilities (phi), indexed by book, term and topic."""
    mixtures = np.ones((len(likelihoods), 1, likelihoods.shape[2]))
    for _ in range(_INFERENCE_STEPS_PER_BOOK - 1):
        scales = counts / (likelihoods @ mixtures.swapaxes(1, 2))
        mixtures = _exp_digamma(
            BOOK_TOPIC_PRIOR + mixtures * (scales.swapaxes(1, 2) @ likelihoods)
        )
    return likelihoods * mixtures


def _to_matrix(lists: pa.Array | pa.ChunkedArray, n_topics: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, n_topics)


def _to_record_batch(
    masses: np.ndarray, **key_columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    offsets = np.arange(0, masses.size + 1, masses.shape[1], dtype=np.int32)
    columns = key_columns | {
        "masses": pa.ListArray.from_arrays(offsets, masses.ravel())
    }
    arrays = [
        columns.get(field.name, pa.nulls(len(masses), field.type))
        for field in _TOPIC_ALLOCATION_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_TOPIC_ALLOCATION_SCHEMA)


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to three decimal places by two recurrence steps and a series."""
    shifted = values + 1.5
    return (shifted + 1 / (24 * shifted)) * np.exp(-1 / values - 1 / (values + 1))


def _select_top_terms(
    term_masses: DataFrame, n_topics: int, n_top_terms: int
) -> list[list[str]]:
    """Return the terms that contribute most to each topic's KL divergence from the corpus.

    This ranking demotes terms that are common across all topics.
    """
    topic_sizes = term_masses.agg(_sum_topic_masses(n_topics)).first().masses
    topic_share = get(
        lit([size / (sum(topic_sizes) or 1) for size in topic_sizes]), col("topic")
    )
    masses = term_masses.select("*", posexplode("masses").alias("topic", "mass")).where(
        "mass > 0"
    )
    divergence = col("mass") * log(col("mass") / (_sum("masses") * topic_share))
    ranked = top_k(masses, ["topic"], [divergence.desc(), "term"], n_top_terms)
    top_terms = [[] for _ in range(n_topics)]
    for topic, _, term in sorted(ranked.select("topic", "rank", "term").collect()):
        top_terms[topic].append(term)
    return top_terms
