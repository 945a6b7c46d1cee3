"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` columns. The first stage drops texts that are null, empty or
contain no letters, and the third drops duplicate rows. Every stage returns an empty table for empty
input, processes texts of any length without truncation, and ignores columns not in ``documents``.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from evenshelf.llm import (
    language,
    near_duplicates,
    quality,
    queries,
    secret_scan,
    sequences,
)
from evenshelf.llm.vocabularies import resolve_tokenizer_path
from evenshelf.scratch import store_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents unambiguously classified as one of ``languages``, filling in null ``lang``.

    The model is trained on the corpus's own labels, and all languages are selected by default. A
    tie between two languages is ambiguous. Requesting a language with no labelled documents is an
    error. If no language is requested and no document is labelled, all texts containing a letter
    are kept and a warning is issued.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language.fit_language_model(docs).select_languages(docs, languages)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Thresholds are inclusive.

    The stop word rule is skipped for documents whose ``lang`` has no stop word list.
    """
    return quality.filter_by_quality(docs.select(*DOCUMENT_COLUMNS), lang="lang")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    If several rows share that id, only one is kept. Rows with no id or no words are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No documents are dropped.

    Secrets that overlap or start at the same offset share a placeholder. Null text stays null.
    """
    redacted = secret_scan.redact_secrets(
        docs, resolve_tokenizer_path(queries.SECRET_SCAN_RANKS_FILE)
    )
    return redacted.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's position in a training sequence, with ``token_ids`` as the last column.

    Only texts longer than a sequence are split. A null or empty text yields just the end token,
    and duplicate rows are packed once per occurrence.
    """
    packed = sequences.pack_pieces(queries.split_with_checksums(docs))
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``, writing each result to the shared directory."""
    docs = queries.read_corpus(spark, sf_dir, "documents", *DOCUMENT_COLUMNS)
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), name)
    return docs
