"""Language identification using multinomial naive Bayes over hashed character n-grams.

The model is a matrix of languages by hash buckets, so its size does not depend on the corpus. It is
trained on every labelled text and broadcast to score full texts without a shuffle.
"""

import logging
import string
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from evenshelf import limits
from evenshelf.llm.columns import (
    iter_chunk_slices,
    map_text_chunks,
    records,
    filter_by_struct,
    unique_column_name,
    whole_text,
    with_struct_fields,
)
from evenshelf.llm.hashing import mix64
from evenshelf.llm.ragged import Ragged, lengths_to_offsets

UNDETERMINED = "und"
MIN_SCORE = 0.65
MAX_NGRAM_ORDER = 4
BUCKET_BITS = 17
SMOOTHING = 0.1

_N_BUCKETS = 1 << BUCKET_BITS
_HASH_MULTIPLIERS = mix64(np.arange(MAX_NGRAM_ORDER)).astype(np.uint32) | np.uint32(1)
_CHUNK_BYTES = 128 << 10
_NGRAM_PADDING = "\0" * (MAX_NGRAM_ORDER - 1)
_LETTER_BYTE_TABLE = bytes(
    value if value > 127 or chr(value) in string.ascii_letters else 0
    for value in range(256)
)
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and n-gram bucket log probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        table = spark.read.parquet(folder).toArrow().sort_by("lang")
        matrix = table["log_probabilities"].combine_chunks().flatten().to_numpy()
        languages = table["lang"].to_pylist()
        log_priors = table["log_prior"].to_numpy()
        return cls(languages, log_priors, matrix.reshape(-1, _N_BUCKETS))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder as Parquet, with one row per language."""
        offsets = _N_BUCKETS * np.arange(len(self.languages) + 1)
        columns = {
            "lang": pa.array(self.languages, pa.string()),
            "log_prior": self.log_priors,
            "log_probabilities": Ragged(
                self.log_probabilities.ravel(), offsets
            ).to_lists(),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(folder)

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its posterior probability as ``score``.

        A text that is null or has no letters gets ``und`` and 0, as does every text if the model
        has no languages. Ties are broken alphabetically. Duplicate rows produce duplicate results,
        empty input produces no rows, and existing columns with the output names are overwritten.
        """
        return with_struct_fields(docs, self._prediction(docs, text))

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE, text: str = "text"
    ) -> DataFrame:
        """Return the rows identified as a known language with at least ``min_score``, unchanged."""
        prediction = self._prediction(docs, text)
        return filter_by_struct(
            docs, prediction, lambda result: _is_confident(result, min_score)
        )

    def select_languages(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = MIN_SCORE,
        label: str = "lang",
        text: str = "text",
    ) -> DataFrame:
        """Filter like ``keep_identified``, restricted to ``languages``, and fill nulls in ``label``.

        Raises ``ValueError`` if a requested language is not in the model. Otherwise, a model with no
        languages has no basis for rejecting a text, so it logs a warning and keeps every text that
        contains a letter.
        """
        if unknown := set(languages or ()) - set(self.languages):
            raise ValueError(
                f"no document is labelled with {sorted(unknown)} to learn from"
            )
        if not self.languages:
            _LOG.warning(
                "no document has a language to learn from, so none is identified"
            )
            return docs.where(col(text).rlike(r"\p{L}"))
        temp_column = unique_column_name(docs, "found")
        scored = with_struct_fields(
            docs, struct(self._prediction(docs, text).alias(temp_column))
        )
        prediction = col(temp_column)
        allowed = self.languages if languages is None else list(languages)
        filtered = scored.where(
            _is_confident(prediction, min_score) & prediction["lang_pred"].isin(allowed)
        )
        return filtered.withColumn(
            label, coalesce(label, prediction["lang_pred"])
        ).drop(temp_column)

    def _prediction(self, docs: DataFrame, text: str) -> Column:
        model_params = (self.languages, self.log_priors, self.log_probabilities)
        broadcast_params = docs.sparkSession.sparkContext.broadcast(model_params)

        def classify(texts: pa.Array) -> pa.Array:
            return _classify(texts, *broadcast_params.value)

        return map_text_chunks(
            text, lambda: classify, "lang_pred string, score double", _CHUNK_BYTES
        )


def fit_language_model(
    docs: DataFrame, label: str = "lang", text: str = "text"
) -> LanguageModel:
    """Fit a model on the n-gram counts of all labelled rows. Null texts contribute no n-grams.

    Raises ``ValueError`` if there are so many labels that the matrix would exceed the broadcast limit.
    """
    labelled = docs.where(col(label).isNotNull()).select(
        col(label).cast("string").alias("lang"), whole_text(text).alias("text")
    )
    max_languages = max(limits.max_broadcast_bytes(docs.sparkSession), 64 << 20) // (
        4 * _N_BUCKETS
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need a higher {limits.MAX_BROADCAST_BYTES_KEY}"
        )
    languages = list(doc_counts)

    counts = _count_ngrams(labelled, languages)
    is_observed = counts.any(axis=0)
    smoothed = counts[:, is_observed] + SMOOTHING
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, is_observed] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    class_counts = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        languages, np.log(class_counts / class_counts.sum()), log_probabilities
    )


def hash_ngrams(texts: pa.Array) -> Iterator[Ragged]:
    """Yield each text's n-gram hash buckets as sparse matrix rows, for each order starting at 1.

    Texts are lowercased, and ASCII digits, punctuation and whitespace all map to the same blank
    character. All-blank n-grams hash to bucket 0, which has zero weight.
    """
    lowercased = pc.utf8_lower(texts)
    padded = Ragged.of_bytes(pc.binary_replace_slice(lowercased, 0, 0, _NGRAM_PADDING))
    characters = (
        padded.values.tobytes().translate(_LETTER_BYTE_TABLE).decode() + _NGRAM_PADDING
    )
    code_points = np.frombuffer(characters.encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(
        pc.utf8_length(lowercased).to_numpy() + len(_NGRAM_PADDING)
    )
    hashes = np.zeros(offsets[-1], np.uint32)
    for position, multiplier in enumerate(_HASH_MULTIPLIERS):
        hashes ^= hashes >> np.uint32(15)
        hashes += code_points[position : position + len(hashes)]
        hashes *= multiplier
        yield Ragged((hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.intp), offsets)


def _is_confident(prediction: Column, min_score: float) -> Column:
    return (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["score"] >= min_score
    )


def _count_ngrams(labelled: DataFrame, languages: list[str]) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), _N_BUCKETS), np.int64)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                bucket_counts = totals[languages.index(language)]
                for chunk_slice in iter_chunk_slices(texts, 4 * _CHUNK_BYTES):
                    for ngrams in hash_ngrams(texts[chunk_slice]):
                        bucket_counts[1:] += np.bincount(
                            ngrams.values, minlength=_N_BUCKETS
                        )[1:]
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": totals.ravel()[nonzero_indices]}
        )

    partial_counts = labelled.mapInArrow(count_partition, "cell long, n long")
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _N_BUCKETS))
    counts.ravel()[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    return counts


def _classify(
    texts: pa.Array,
    languages: list[str],
    log_priors: np.ndarray,
    log_probabilities: np.ndarray,
) -> pa.Array:
    if not languages:
        return records(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    log_likelihoods = np.zeros((len(languages), len(texts)))
    for ngrams in hash_ngrams(texts):
        for log_likelihood, weights in zip(log_likelihoods, log_probabilities):
            log_likelihood += np.add.reduceat(
                weights.take(ngrams.values), ngrams.bounds[:-1]
            )

    # Each character is counted once per n-gram order, so rescale to avoid overconfident scores.
    log_joint = log_priors[:, None] + log_likelihoods / MAX_NGRAM_ORDER
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    best_indices = np.where(has_letter, log_joint.argmax(axis=0), len(languages))
    return records(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(best_indices),
        score=posterior * has_letter,
    )
