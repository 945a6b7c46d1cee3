"""Near-duplicate detection using MinHash sketches, an LSH forest and exact verification.

Documents with identical shingle sets are deduplicated first, using partial aggregation. ``forest``
generates candidate pairs among the distinct sets, and ``confirm`` verifies them against the full
sets. Text is shuffled only for documents in a candidate pair, and the links are never funnelled
through a single task.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, bool_or, coalesce, col, count, when
from xxhash import xxh3_128_digest

from evenshelf.llm import forest
from evenshelf.llm.columns import (
    map_text_chunks,
    records,
    unique_column_name,
    whole_text,
    with_struct_fields,
)
from evenshelf.llm.confirm import BLOCK_DOCS, Confirmer
from evenshelf.llm.shingles import build_shingle_sets
from evenshelf.operators.skew import (
    prepare_lookup_table,
    estimate_table_bytes,
    with_join_hint,
)
from evenshelf.scratch import materialize_measuring, store_table

THRESHOLD = 0.8
SHINGLE_WORDS = 5

_CHUNK_BYTES = 1 << 20


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Each connected component is identified by its smallest integer key, and only that document is
    kept. Every link is verified exactly, barring 64-bit shingle hash collisions. The LSH forest is
    tuned for thresholds of about 0.7 and above; like any MinHash method, it has a small chance of
    missing a link. ``block_docs`` is the number of documents compared at once during verification.

    A document with no words, a null text or a null key is never linked and is always kept. Rows
    with the same key are treated as one document, and each gets its result. Empty input produces no
    rows. Other columns are ignored. ``docs`` is scanned twice.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(
        col(key).cast("long").alias("doc_id"), whole_text(text).alias("text")
    )
    sketches = store_table(_compute_sketches(texts, shingle_words), "sketches")
    distinct_sets = (
        sketches.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_copies"),
            any_value("signature").alias("signature"),
            any_value("probe").alias("probe"),
        )
    )

    candidates = forest.find_candidate_pairs(distinct_sets, threshold)
    exact_threshold = Fraction(threshold).limit_denominator()
    linked_docs = Confirmer(exact_threshold, shingle_words, block_docs).components(
        texts, candidates
    )

    duplicate_sets = distinct_sets.join(linked_docs.distinct(), "doc_id", "left")
    duplicate_sets = duplicate_sets.where(
        (col("n_copies") > 1) | col("component_id").isNotNull()
    )
    components = duplicate_sets.select(
        "digest", coalesce("component_id", "doc_id").alias("smallest")
    )
    component_id = coalesce("smallest", "doc_id")
    return sketches.join(prepare_lookup_table(components), "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, unchanged and deduplicated by key."""
    groups = group_near_duplicates(docs, threshold, shingle_words, key, text)
    join_key = unique_column_name(docs, "key")
    duplicate_keys = (
        groups.where(col("doc_id").isNotNull())
        .groupBy(col("doc_id").alias(join_key))
        .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
        .where("NOT kept OR n_rows > 1")
    )
    duplicate_keys, n_bytes, has_kept_duplicates = materialize_measuring(
        duplicate_keys, estimate_table_bytes(duplicate_keys), bool_or("kept")
    )

    def join_on_keys(keys_df: DataFrame, how: str) -> DataFrame:
        hinted_keys = with_join_hint(keys_df.select(join_key), n_bytes)
        return docs.join(hinted_keys, col(key) == col(join_key), how)

    unique_docs = join_on_keys(duplicate_keys, "left_anti")
    if not has_kept_duplicates:
        return unique_docs
    return unique_docs.union(
        join_on_keys(duplicate_keys.where("kept"), "left_semi").dropDuplicates([key])
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's shingle count, sketch and set ``digest`` (null if it cannot be linked)."""

    def sketch_chunk(chunk: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(chunk, shingle_words)
        digests = pa.array(map(xxh3_128_digest, shingle_sets.rows()), pa.binary())
        return records(
            n_shingles=shingle_sets.lengths,
            digest=digests,
            **forest.sketch(shingle_sets)
        )

    result_schema = "n_shingles long, digest binary, signature binary, probe binary"
    sketches = with_struct_fields(
        texts,
        map_text_chunks("text", lambda: sketch_chunk, result_schema, _CHUNK_BYTES),
    )
    can_link = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    return sketches.drop("text").withColumn("digest", when(can_link, col("digest")))
