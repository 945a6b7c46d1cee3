"""TF-IDF over a whole corpus, within each group, and across groups.

A term's weight in a document is its relative frequency times ``ln(N / (1 + df))``, where ``N`` is
the number of documents, including empty ones, and ``df`` is the number that contain the term. A
term that occurs in every document therefore has a negative weight. Only the top-weighted terms of
each document are kept.

The operators take *bags* (bags of words): one row per document with its term counts (see
``count_terms``). They scan their input more than once, so pass bags that are materialized or saved.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from evenshelf import limits
from evenshelf.functions.bags import add_up, count_text_terms
from evenshelf.functions.binding import expand_struct
from evenshelf.functions.numbers import desc_rounded, total
from evenshelf.functions.text import STOP_WORDS, extract_terms
from evenshelf.operators.keyed import top_k
from evenshelf.operators.skew import (
    TieredLookup,
    attach,
    get_parallelism,
    join_null_safe,
    estimate_row_bytes,
    estimate_table_bytes,
    with_join_hint,
    count_sort_tasks,
    split_skewed_groups,
    with_offset,
)
from evenshelf.scratch import materialize, materialize_measuring
from evenshelf.session import run_concurrently

MAX_TERMS_PER_DOCUMENT = 500
WEIGHT_DECIMALS = 12
BAG_COLUMNS = ("n_terms", "terms", "counts")

# Estimated sort memory per posting (document-term pair), excluding the document and group keys:
# the term, a few numeric fields and the sorter's record pointer.
_POSTING_BYTES = 96


@dataclass(frozen=True)
class Vocabulary:
    """Corpus statistics: the document count and a table of ``term`` and ``df``."""

    n_documents: int
    frequencies: DataFrame

    @classmethod
    def of(cls, bags: DataFrame) -> "Vocabulary":
        """Build the vocabulary of a corpus from its bags."""
        return cls(bags.count(), document_frequency(bags))

    @property
    def numbering(self) -> list[str]:
        """The term ID column added by ``numbered``, or an empty list if it is absent."""
        return [name for name in self.frequencies.columns if name == "number"]

    @cached_property
    def lookup(self) -> TieredLookup:
        """The document frequencies as a lookup table, built once and reused across joins."""
        frequencies = self.frequencies.select("term", "df", *self.numbering)
        return TieredLookup.of(frequencies, ["term"], "df")

    def numbered(self) -> "Vocabulary":
        """Add a term ID, ``number``, from 0 by descending ``df``. Computed weights include it."""
        frequencies = materialize(self.frequencies.select("term", "df"))
        with_term_ids = with_offset(frequencies, [], [desc("df"), "term"], "number")
        return Vocabulary(self.n_documents, materialize(with_term_ids))

    def with_idf(self) -> DataFrame:
        """Return the frequencies with each term's inverse document frequency as ``idf``."""
        return self.frequencies.withColumn("idf", idf(lit(self.n_documents), col("df")))


def idf(n_documents: Column, doc_freq: Column) -> Column:
    """Return the inverse document frequency of a term found in ``doc_freq`` of ``n_documents``."""
    return log(n_documents / (doc_freq + 1))


def term_sort_order() -> list[Column]:
    """Return the sort order used to rank a document's terms and select the top k."""
    return [desc_rounded("weight", WEIGHT_DECIMALS), asc("term")]


def count_terms(
    documents: DataFrame, text_col: str, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Convert documents to bags, replacing ``text_col`` with n_terms, terms and counts."""
    return documents.select(
        "*", expand_struct(count_text_terms(col(text_col), stop_words))
    ).drop(text_col)


def term_frequency(bags: DataFrame) -> DataFrame:
    """Explode bags to one row per ``term``, with its count ``n`` and relative frequency ``tf``."""
    exploded = bags.select(
        "*", inline(arrays_zip("terms", "counts")).alias("term", "n")
    )
    n = col("n").cast("long")
    return exploded.withColumns({"n": n, "tf": n / col("n_terms")}).drop(*BAG_COLUMNS)


def document_frequency(bags: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the documents that contain each term, per ``group_cols``, as ``df``."""
    postings = bags.select(*group_cols, explode("terms").alias("term"))
    return postings.groupBy(*group_cols, "term").agg(count("*").alias("df"))


def fit_vocabulary(
    documents: DataFrame, text_col: str, stop_words: Collection[str] = STOP_WORDS
) -> Vocabulary:
    """Build a vocabulary from documents that need no weights, skipping per-document term counts."""
    terms = array_distinct(extract_terms(col(text_col), stop_words))
    document_terms = documents.select(expand_struct(struct(terms.alias("terms"))))
    return Vocabulary(documents.count(), document_frequency(document_terms))


def keep_top_terms(
    weights: DataFrame, key: Sequence[str], k: int = MAX_TERMS_PER_DOCUMENT
) -> DataFrame:
    """Keep each document's top ``k`` terms by weight and add their ``rank``."""
    return top_k(weights, key, term_sort_order(), k)


def apply_tf_idf(
    bags: DataFrame,
    key: str,
    vocabulary: Vocabulary,
    k: int = MAX_TERMS_PER_DOCUMENT,
    ranked: bool = False,
) -> DataFrame:
    """Compute TF-IDF using a given vocabulary. Returns ``key``, term, df (0 if unseen) and weight.

    Unless ``ranked`` requests a rank column, only documents with more than ``k`` distinct terms
    are shuffled and sorted. The result is empty if the vocabulary has no documents.
    """
    doc_freq = coalesce("df", lit(0))
    weight = col("tf") * idf(lit(vocabulary.n_documents), doc_freq)

    def compute_weights(input_bags: DataFrame) -> DataFrame:
        terms = term_frequency(input_bags.where(lit(vocabulary.n_documents > 0)))
        joined = vocabulary.lookup.attach(terms)
        return joined.select(
            key,
            "term",
            doc_freq.alias("df"),
            weight.alias("weight"),
            *vocabulary.numbering
        )

    if ranked:
        return keep_top_terms(compute_weights(bags).repartition(key), [key], k)
    exceeds_k = F.size("terms") > k
    truncated = keep_top_terms(compute_weights(bags.where(exceeds_k)), [key], k).drop(
        "rank"
    )
    return compute_weights(bags.where(~exceeds_k)).unionByName(truncated)


def tf_idf(
    bags: DataFrame,
    key: str,
    k: int = MAX_TERMS_PER_DOCUMENT,
    ranked: bool = False,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Compute TF-IDF with ``bags`` as the corpus. Returns ``key``, term and weight.

    Pass the corpus's ``vocabulary``, if available, to avoid recomputing it.
    """
    return apply_tf_idf(bags, key, vocabulary or Vocabulary.of(bags), k, ranked).drop(
        "df"
    )


def tf_idf_within_groups(
    bags: DataFrame,
    key: str,
    group: str,
    k: int = MAX_TERMS_PER_DOCUMENT,
    only: DataFrame | None = None,
    home: str | None = None,
) -> DataFrame:
    """Compute TF-IDF with each group as a corpus. Returns ``key``, term, ``group``, weight, rank.

    A group that fits in one task is shuffled once, as bags, and needs no further shuffle. A skewed
    group is distributed across the cluster, and its frequencies are aggregated and joined back.

    ``only``, a table of distinct terms, filters the result to those terms and drops the rank. The
    other terms are then sorted only in documents with more than ``k`` distinct terms.

    ``home`` names the column by which the bags are bucketed. It is constant within a group, and
    null for a group that spans buckets. Groups that fit in one task are then processed without a
    shuffle, unless a bucket is too large for one task to sort.
    """
    is_long = (F.size("terms") > k).alias("_is_long")
    partition_key = (col(home) if home else xxhash64(group)).alias("_home")
    bags = bags.select(key, group, *BAG_COLUMNS, is_long, partition_key)
    overflows = _estimate_sort_load(bags, key, group) > 1
    if home:
        regular, skewed = _split_without_shuffle(bags, group, overflows)
    else:
        regular, skewed, _ = split_skewed_groups(
            bags, [group], F.size("counts") + 1, overflows=overflows
        )
    if not home or _has_oversized_partition(regular, key, group):
        regular = _repartition_by_group(
            regular, group, _count_tf_idf_tasks(regular, key, group)
        )
    index = keep_top_terms(
        _filter_top_k_candidates(_tf_idf_by_window(regular, group), only),
        [key, "_home"],
        k,
    )
    if skewed is not None:
        n_tasks = _count_tf_idf_tasks(skewed, key, group)
        skewed = materialize(skewed.drop("_home").repartition(n_tasks, key))
        skewed_weights = _filter_top_k_candidates(
            _tf_idf_by_join(skewed, group), only
        ).repartition(n_tasks, key)
        index = index.drop("_home").unionByName(
            keep_top_terms(skewed_weights, [key], k)
        )
    if only is None:
        return index.select(key, "term", group, "weight", "rank")
    return index.where("_is_wanted").select(key, "term", group, "weight")


def tf_idf_across_groups(
    counts: DataFrame, group: str, k: int = MAX_TERMS_PER_DOCUMENT
) -> DataFrame:
    """Compute TF-IDF with each group as one document. Returns ``group``, term, weight and rank.

    ``counts`` comes from ``count_group_terms`` or ``merge_bags``. The result equals indexing each
    group's texts joined by spaces, but no group's text or vocabulary has to fit in a single task.
    """
    counts = materialize(counts)
    return apply_group_tf_idf(counts, compute_group_frequency(counts), group, k)


def compute_group_frequency(
    counts: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Count the groups that contain each term, as ``df``.

    Given the ``previous_counts`` that ``counts`` replaces, return the change in ``df`` instead.
    """
    deltas = counts.select("term", lit(1).alias("df"))
    if previous_counts is not None:
        deltas = deltas.union(previous_counts.select("term", lit(-1)))
    return (
        deltas.dropna()
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
        .where(col("df") != 0)
    )


def apply_group_tf_idf(
    counts: DataFrame,
    frequencies: DataFrame,
    group: str,
    k: int = MAX_TERMS_PER_DOCUMENT,
) -> DataFrame:
    """Compute ``tf_idf_across_groups`` from stored counts and their ``compute_group_frequency``.

    A group that fits in one task is shuffled there and sorted once. A skewed group is pruned to
    its top terms before the shuffle.
    """
    group_size = col("_n_held")
    max_rows = limits.max_group_rows(counts.sparkSession)
    totals = counts.groupBy(group).agg(
        F.sum("n").alias("_n_terms"), count("*").alias("_n_held")
    )
    metrics = (
        count("*"),
        estimate_table_bytes(totals),
        total(group_size),
        count_if(group_size > max_rows),
    )
    (totals, n_groups, n_bytes, n_postings, n_skewed), lookup = run_concurrently(
        counts.sparkSession,
        partial(materialize_measuring, totals, *metrics),
        lambda: TieredLookup.of(frequencies, ["term"], "df"),
    )
    weight = col("n") / col("_n_terms") * idf(lit(n_groups), col("df"))
    postings = counts.where(col("term").isNotNull())

    def compute_weights(group_filter: Column) -> DataFrame:
        group_totals = with_join_hint(totals.where(group_filter), n_bytes)
        joined = lookup.attach(join_null_safe(postings, group_totals, [group], "inner"))
        return joined.select(group, "term", weight.alias("weight"))

    regular = _repartition_by_group(
        compute_weights(group_size <= max_rows),
        group,
        count_sort_tasks(counts, n_postings),
    )
    index = keep_top_terms(regular, ["_home", group], k).drop("_home")
    return (
        index.unionByName(
            keep_top_terms(compute_weights(group_size > max_rows), [group], k)
        )
        if n_skewed
        else index
    )


def count_group_terms(
    documents: DataFrame,
    group: str,
    text_col: str,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Count terms per group from raw text. A null term with count 0 preserves empty groups."""
    bags = count_terms(
        documents.select(group, col(text_col).alias("_text")), "_text", stop_words
    )
    return merge_bags(materialize(bags), group)


def merge_bags(bags: DataFrame, group: str) -> DataFrame:
    """Sum bags into per-group term counts, producing the same table as ``count_group_terms``.

    A group that fits in one task is shuffled as bags; only skewed groups are exploded and shuffled
    by term. The result is materialized.
    """
    has_terms = F.size("counts") > 0
    terms = when(has_terms, col("terms")).otherwise(array(lit(None))).alias("terms")
    counts = when(has_terms, col("counts")).otherwise(array(lit(0))).alias("counts")
    exploded_terms = inline(arrays_zip("terms", "counts")).alias("term", "n")

    regular, skewed = _split_and_repartition(bags.select(group, terms, counts), group)
    schema = regular.select(group, "terms", col("counts").cast("array<long>")).schema
    regular_counts = materialize(
        regular.drop("_home").mapInArrow(add_up, schema)
    ).select(group, exploded_terms)
    if skewed is None:
        return regular_counts
    skewed_counts = (
        skewed.select(group, exploded_terms)
        .groupBy(group, "term")
        .agg(total("n").alias("n"))
    )
    return regular_counts.unionByName(materialize(skewed_counts))


def l2_normalize(index: DataFrame, key: str) -> DataFrame:
    """Scale each document's weights to unit L2 norm. All-zero documents stay zero."""
    norm = sqrt(F.sum(col("weight") * col("weight")).over(Window.partitionBy(key)))
    return index.withColumn("weight", coalesce(try_divide("weight", norm), lit(0.0)))


def _split_and_repartition(
    bags: DataFrame, group: str
) -> tuple[DataFrame, DataFrame | None]:
    regular, skewed, n_postings = split_skewed_groups(
        bags, [group], F.size("terms") + 1
    )
    return (
        _repartition_by_group(regular, group, count_sort_tasks(bags, n_postings)),
        skewed,
    )


def _repartition_by_group(bags: DataFrame, group: str, n_tasks: int) -> DataFrame:
    return bags.withColumn("_home", xxhash64(group)).repartition(n_tasks, "_home")


def _estimate_sort_load(bags: DataFrame, key: str, group: str) -> Column:
    """Return an aggregate estimating the sort tasks needed. Each term repeats its key and group."""
    spark = bags.sparkSession
    n_rows = F.size("counts") + 1
    n_bytes = n_rows * (estimate_row_bytes(bags.select(key, group)) + _POSTING_BYTES)
    tasks_by_rows = total(n_rows) / limits.max_task_rows(spark)
    return greatest(tasks_by_rows, total(n_bytes) / limits.max_sort_bytes(spark))


def _count_tf_idf_tasks(bags: DataFrame, key: str, group: str) -> int:
    n_postings, load = bags.agg(
        total(F.size("counts")), _estimate_sort_load(bags, key, group)
    ).first()
    return max(get_parallelism(bags, n_postings), math.ceil(load))


def _has_oversized_partition(bags: DataFrame, key: str, group: str) -> bool:
    """Check if any bucket is too large to sort. A layout adds no buckets as the corpus grows."""
    loads = bags.groupBy("_home").agg(
        _estimate_sort_load(bags, key, group).alias("load")
    )
    return (loads.agg(F.max("load")).first()[0] or 0) > 1


def _split_without_shuffle(
    bags: DataFrame, group: str, overflows: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split off only groups that span buckets or exceed a task. The layout balances the rest."""
    has_bucket = col("_home").isNotNull()
    oversized_rows = limits.max_group_rows(bags.sparkSession) + 1
    # The counts array has the same length as terms and is much cheaper to read.
    size = when(has_bucket, F.size("counts") + 1).otherwise(oversized_rows)
    regular, skewed, _ = split_skewed_groups(
        bags, [group], size, stragglers=False, overflows=overflows
    )
    return (regular if skewed is None else regular.where(has_bucket)), skewed


def _tf_idf_by_window(bags: DataFrame, group: str) -> DataFrame:
    """Compute TF-IDF with windows keyed on ``_home``, so bags partitioned by it need no shuffle."""
    # Sorting on hashes first is much faster than on URLs, which share long prefixes.
    group_window = Window.partitionBy("_group_hash", "_home", group)
    term_window = Window.partitionBy(
        xxhash64("_group_hash", "term"), "_home", "term", group
    )
    hashed_bags = bags.withColumn("_group_hash", xxhash64(group))
    hashed_bags = hashed_bags.withColumn("_n_documents", count("*").over(group_window))
    weight = col("tf") * idf(col("_n_documents"), count("*").over(term_window))
    return term_frequency(hashed_bags).withColumn("weight", weight).drop("_group_hash")


def _tf_idf_by_join(bags: DataFrame, group: str) -> DataFrame:
    group_sizes = bags.groupBy(group).agg(count("*").alias("_n_documents"))
    frequencies = TieredLookup.of(
        document_frequency(bags, [group]), ["term", group], "df"
    )
    terms = frequencies.attach(term_frequency(attach(bags, group_sizes, [group])))
    weight = col("tf") * idf(col("_n_documents"), col("df"))
    return terms.withColumn("weight", weight).drop("df")


def _filter_top_k_candidates(weights: DataFrame, only: DataFrame | None) -> DataFrame:
    """Keep the requested terms, plus all terms of long documents, which compete for the top k."""
    if only is None:
        return weights
    flagged = weights.join(only.withColumn("_is_wanted", lit(True)), "term", "left")
    return flagged.where(col("_is_wanted") | col("_is_long"))
