"""Sentence-level toxicity scoring, trained on document labels by multiple-instance learning.

A sentence's features are its words and their stems. Spark counts document frequencies per class,
and features overrepresented in the toxic class are selected as cues. Training documents are then
reduced to their cues, and ``noisy_or`` fits the weights. Scoring covers every sentence of every
text and needs no shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from evenshelf.llm import noisy_or
from evenshelf.llm.columns import (
    map_text_chunks,
    records,
    whole_text,
    with_struct_fields,
)
from evenshelf.llm.hashing import hash_items, mix64
from evenshelf.llm.ragged import Ragged, lengths_to_offsets, lookup_positions
from evenshelf.llm.words import (
    WHITE_SPACE,
    Words,
    to_bytes_list,
    compute_document_frequencies,
    byte_membership_mask,
    split_terms,
)
from evenshelf.operators.skew import prepare_lookup_table
from evenshelf.scratch import materialize, store_table

MAX_TRAINING_DOCS = 20_000
MAX_TRAINING_BYTES = 48 << 20
TOXIC_SPAN_THRESHOLD = 0.5

# Variants of an insult share a stem, but its length varies by word, so use several prefix lengths.
STEM_LENGTHS = range(3, 9)

# Minimum toxic document frequency of a cue, and its minimum lift over the clean class.
MIN_CUE_DOCS = 2
MIN_CUE_LIFT = 3.0

_RESULT_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted cue hashes, their weights, and the bias (the logit of a sentence with no cues)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a saved model."""
        cues, weights, bias = spark.read.parquet(folder).first()
        return cls(
            np.array(cues, np.int64).view(np.uint64), np.array(weights, float), bias
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as Parquet in a new folder."""
        row = {
            "cues": [self.cues.view(np.int64)],
            "weights": [self.weights],
            "bias": [self.bias],
        }
        spark.createDataFrame(pa.table(row)).write.parquet(folder)

    def score(
        self,
        docs: DataFrame,
        offending_score: float = TOXIC_SPAN_THRESHOLD,
        text: str = "text",
    ) -> DataFrame:
        """Add ``score``, the probability that any sentence is toxic, and ``offending`` spans.

        Spans are (start, end, score) for sentences scoring at least ``offending_score``, with
        offsets in code points and an exclusive end. Null text or text without words scores 0.
        Duplicate rows are preserved, empty input gives empty output, and existing columns of the
        same name are overwritten.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.cues, self.weights, self.bias)
        )

        def score_chunk(texts: pa.Array) -> pa.Array:
            return _score_texts(texts, *model_bc.value, offending_score)

        return with_struct_fields(
            docs, map_text_chunks(text, lambda: score_chunk, _RESULT_SCHEMA)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a toxicity model on the rows labelled 0 or 1, ignoring all others.

    The label column comes from ``labels``, joined on ``key``, if given, and otherwise from
    ``docs``. The join shuffles text hashes rather than texts. Rows with a null join key are
    unlabelled, and a text with both labels counts in both classes.

    Each class is sampled by hash to at most ``max_docs`` distinct, untruncated texts totalling at
    most ``max_bytes``, and importance-weighted to represent the full class. This bounds the model
    size and the data collected to the driver. With no toxic examples, the model has no cues and
    scores every text near 0.
    """
    sizes = _get_labelled_sizes(docs, labels, label, key, text)
    sizes = materialize(sizes.where(col("n_bytes") <= max_bytes).distinct())
    toxic = _sample_class(sizes.where("is_toxic"), max_docs, max_bytes)
    clean = _sample_class(sizes.where("NOT is_toxic"), max_docs, max_bytes)
    sample = _fetch_sampled_texts(
        docs, text, pa.concat_tables([toxic.drawn, clean.drawn])
    )
    cues = _select_cues(sample, len(toxic.drawn), len(clean.drawn))
    cues_bc = docs.sparkSession.sparkContext.broadcast(cues)

    def featurize_chunk(texts: pa.Array) -> pa.Array:
        return _extract_sentence_cues(texts, cues_bc.value)

    schema = "n_sentences long, sentences array<array<int>>"
    featurized = with_struct_fields(
        sample, map_text_chunks("text", lambda: featurize_chunk, schema)
    )
    non_empty = featurized.drop("text").where("n_sentences > 0").toArrow()
    examples = non_empty.sort_by([("draw", "ascending"), ("is_toxic", "ascending")])
    weights, bias = noisy_or.fit_weights(
        _build_training_bags(examples, toxic, clean), len(cues)
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


class _ClassSample(NamedTuple):
    """The text hashes sampled from one class, and their importance weight."""

    drawn: pa.Table
    importance: float


class _SentenceCues(NamedTuple):
    """A chunk's sentences that contain a word, and their cue hits as (sentence, cue) indices."""

    bounds: np.ndarray
    first_bytes: np.ndarray
    end_bytes: np.ndarray
    sentence_of_hit: np.ndarray
    cue_of_hit: np.ndarray


def _get_labelled_sizes(
    docs: DataFrame, labels: DataFrame | None, label: str, key: str, text: str
) -> DataFrame:
    """Return the hash (``draw``), ``n_bytes`` and ``is_toxic`` for each labelled text."""
    full_text = whole_text(text)
    label_value = col(label).try_cast("double")
    hash_and_size = xxhash64(full_text).alias("draw"), octet_length(full_text).alias(
        "n_bytes"
    )
    is_toxic = (label_value == 1).alias("is_toxic")
    join_key = col(key).alias("key")
    if labels is None:
        return docs.where(label_value.isin(0, 1)).select(*hash_and_size, is_toxic)
    label_lookup = prepare_lookup_table(
        labels.where(label_value.isin(0, 1)).select(join_key, is_toxic).distinct()
    )
    return docs.select(join_key, *hash_and_size).join(label_lookup, "key").drop("key")


def _sample_class(sizes: DataFrame, max_docs: int, max_bytes: int) -> _ClassSample:
    candidates = sizes.orderBy("draw").limit(max_docs).toArrow()
    n_sampled = int(
        np.count_nonzero(
            lengths_to_offsets(candidates["n_bytes"].to_numpy())[1:] <= max_bytes
        )
    )
    importance = sizes.count() / n_sampled if n_sampled else 1.0
    return _ClassSample(candidates.select(["draw", "is_toxic"])[:n_sampled], importance)


def _fetch_sampled_texts(
    docs: DataFrame, text: str, sampled_hashes: pa.Table
) -> DataFrame:
    """Return the sampled texts, deduplicated. The sample size limit bounds the broadcast."""
    texts = docs.select(whole_text(text).alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    hash_lookup = broadcast(docs.sparkSession.createDataFrame(sampled_hashes))
    return store_table(texts.join(hash_lookup, "draw").distinct(), "sample")


def _select_cues(sample: DataFrame, n_toxic: int, n_clean: int) -> np.ndarray:
    def compute_class_frequencies(is_toxic: bool, count_col: str) -> DataFrame:
        class_docs = sample.where(col("is_toxic") == is_toxic)
        return compute_document_frequencies(class_docs, "text", _extract_features).toDF(
            "key", count_col
        )

    toxic_counts = compute_class_frequencies(True, "in_toxic").where(
        col("in_toxic") >= MIN_CUE_DOCS
    )
    counts = toxic_counts.join(
        compute_class_frequencies(False, "in_clean"), "key", "left"
    )
    clean_rate = (coalesce("in_clean", lit(0)) + 0.5) / (n_clean + 1)
    selected = counts.where(col("in_toxic") >= MIN_CUE_LIFT * n_toxic * clean_rate)
    return np.sort(selected.select("key").toArrow()["key"].to_numpy().view(np.uint64))


def _build_training_bags(
    examples: pa.Table, toxic: _ClassSample, clean: _ClassSample
) -> noisy_or.LabelledBags:
    is_toxic = examples["is_toxic"].to_numpy()
    sentences = examples["sentences"].combine_chunks()
    n_cue_sentences = sentences.value_lengths().to_numpy()
    hits = Ragged.of_lists(sentences.flatten())
    return noisy_or.LabelledBags(
        is_toxic=is_toxic,
        importance=np.where(is_toxic, toxic.importance, clean.importance),
        n_plain_sentences=examples["n_sentences"].to_numpy() - n_cue_sentences,
        document_of_sentence=np.repeat(np.arange(len(is_toxic)), n_cue_sentences),
        sentence_of_hit=hits.row_numbers(),
        cue_of_hit=hits.values,
    )


def _build_feature_table(terms: Words) -> np.ndarray:
    """Return one row per distinct term with the hashes of the term and its stems."""
    stems = (
        pc.utf8_slice_codeunits(terms.distinct, 0, length) for length in STEM_LENGTHS
    )
    forms = enumerate([terms.distinct, *stems])
    return np.column_stack(
        [mix64(hash_items(to_bytes_list(form)), salt) for salt, form in forms]
    )


def _extract_features(texts: pa.Array) -> Ragged:
    terms = split_terms(texts)
    table = _build_feature_table(terms)
    codes = terms.codes.as_sets()
    return Ragged(table[codes.values].ravel(), codes.bounds * table.shape[1])


def _split_sentences(texts: pa.Array, cues: np.ndarray) -> _SentenceCues:
    """Split at newlines and at ``.``, ``!`` or ``?`` before whitespace, and match the cues."""
    chunk = Ragged.of_bytes(texts)
    terms = split_terms(texts)
    is_end = np.append(chunk.values == ord("\n"), True)
    is_end[1:-1] |= (
        byte_membership_mask(chunk.values, b".!?")[:-1]
        & byte_membership_mask(chunk.values, WHITE_SPACE)[1:]
    )
    is_end[chunk.bounds] = True
    ends = np.flatnonzero(is_end)
    terms_before = np.searchsorted(terms.first_bytes, ends)
    has_term = np.diff(terms_before) > 0
    first_terms = terms_before[:-1][has_term]

    cues_by_term = lookup_positions(cues, _build_feature_table(terms))
    matched_terms = np.flatnonzero((cues_by_term >= 0).any(axis=1)[terms.codes.values])
    sentence_idx = np.searchsorted(first_terms, matched_terms, side="right") - 1
    cue_idx = cues_by_term[terms.codes.values[matched_terms]]
    hits = np.unique((sentence_idx[:, None] * len(cues) + cue_idx)[cue_idx >= 0])
    return _SentenceCues(
        np.searchsorted(first_terms, terms.codes.bounds),
        terms.first_bytes[first_terms],
        ends[1:][has_term],
        *np.divmod(hits, max(len(cues), 1)),
    )


def _extract_sentence_cues(texts: pa.Array, cues: np.ndarray) -> pa.Array:
    parsed = _split_sentences(texts, cues)
    cue_sentences, n_hits = np.unique(parsed.sentence_of_hit, return_counts=True)
    cue_lists = Ragged(
        parsed.cue_of_hit.astype(np.int32), lengths_to_offsets(n_hits)
    ).to_lists()
    offsets = pa.array(np.searchsorted(cue_sentences, parsed.bounds), pa.int32())
    return records(
        n_sentences=np.diff(parsed.bounds),
        sentences=pa.ListArray.from_arrays(offsets, cue_lists),
    )


def _score_texts(
    texts: pa.Array,
    cues: np.ndarray,
    weights: np.ndarray,
    bias: float,
    offending_score: float,
) -> pa.Array:
    parsed = _split_sentences(texts, cues)
    n_sentences = len(parsed.first_bytes)
    logits = bias + np.bincount(
        parsed.sentence_of_hit, weights[parsed.cue_of_hit], n_sentences
    )
    hazards = noisy_or.logits_to_hazards(logits)
    scores = noisy_or.hazards_to_probabilities(hazards)
    sentences = Ragged(np.arange(n_sentences), parsed.bounds)
    offending = sentences.where(scores >= offending_score)

    chunk = Ragged.of_bytes(texts)
    continuation_bytes = np.flatnonzero(chunk.values >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    text_starts = to_char_offsets(chunk.bounds[offending.row_numbers()])
    spans = records(
        start=to_char_offsets(parsed.first_bytes[offending.values]) - text_starts,
        end=to_char_offsets(parsed.end_bytes[offending.values]) - text_starts,
        score=scores[offending.values],
    )
    return records(
        score=noisy_or.hazards_to_probabilities(
            np.bincount(sentences.row_numbers(), hazards, len(texts))
        ),
        offending=pa.ListArray.from_arrays(
            pa.array(offending.bounds, pa.int32()), spans
        ),
    )
