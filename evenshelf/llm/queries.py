"""Report queries that take ``(spark, data_dir)`` and read the documents, labels and pages tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from evenshelf.llm import (
    byte_bpe,
    filter_audit,
    html_text,
    language,
    near_duplicates,
    personal_data,
    quality,
    secret_scan,
    sequences,
    token_counts,
    toxicity,
)
from evenshelf.llm.vocabularies import resolve_tokenizer_path
from evenshelf.sources.tables import repartition_if_small

SECRET_SCAN_RANKS_FILE = "byte_bpe_50k.tiktoken"
ENCODING_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
COUNTING_TOKENIZER_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 0
TOKEN_LIMIT = 4096
TOXICITY_THRESHOLD = 0.7
DUPLICATE_SIMILARITY_THRESHOLD = 0.85


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns, key first, repartitioning a small table for expensive per-row work."""
    path = f"{data_dir}/{table_name}.parquet"
    return repartition_if_small(spark.read.parquet(path).select(*columns), path)


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``text`` columns of the documents table."""
    return read_corpus(spark, data_dir, "documents", "doc_id", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, a too-short-or-repetitive flag, and all rule results."""
    base_rules = lit([quality.TOO_SHORT.name, quality.REPEATED_PHRASES.name])
    return quality.judge_quality(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of pattern matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = secret_scan.PATTERN_KINDS
    findings = secret_scan.find_secrets(
        read_texts(spark, data_dir), resolve_tokenizer_path(SECRET_SCAN_RANKS_FILE)
    )
    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(_format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(secret_scan.RANDOM_KIND)).cast("long").alias("n_random"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a third of the labels held out."""
    docs = read_texts(spark, data_dir)
    is_held_out = _is_in_fold(1, n_folds=3)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_toxicity_model(docs, labels.where(~is_held_out))
    spans = transform("offending", lambda span: concat_ws(":", span.start, span.end))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        array_join(spans, ",").alias("offending_sentences"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum and position in a packed sequence."""
    pieces = split_with_checksums(read_texts(spark, data_dir))
    return sequences.pack_pieces(pieces.drop("token_ids"))


def split_with_checksums(docs: DataFrame) -> DataFrame:
    """Split documents into pieces for packing and add the CRC-32 of each piece's token ids."""
    pieces = sequences.tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE), EOS_TOKEN_ID
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    encoded = byte_bpe.round_trip(
        read_texts(spark, data_dir), resolve_tokenizer_path(ENCODING_RANKS_FILE)
    )
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with a quarter of them held out."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text", "lang")
    is_held_out = _is_in_fold(2, n_folds=4)
    predictions = language.fit_language_model(docs.where(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.group_near_duplicates(
        read_texts(spark, data_dir), DUPLICATE_SIMILARITY_THRESHOLD
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_texts(spark, data_dir)
    counts = token_counts.count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER_FILE)
    )
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_corpus(spark, data_dir, "pages", "page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn(
        "n_chars", length("text").cast("long")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept, removed and lost documents per language and step for every order of five filters."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    classes = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    counts = filter_audit.count_masks(
        filter_audit.flag_documents(docs), labels, classes
    )
    return filter_audit.audit_filter_orders(counts)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the high-confidence kinds, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    high_confidence_kinds = [
        recognizer.kind for recognizer in personal_data.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return personal_data.find_personal_data(read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(_format_spans(filter_by_kind(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("personal_data")).alias("spans"),
        array_join(col("personal_data.score").cast("array<string>"), ",").alias(
            "span_scores"
        ),
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
