"""Score and rank indexed documents against a table of text queries.

A document's score is the sum of its weights for the query terms, counting repeated terms each time.
Unmatched documents score 0, so they rank above matched documents with a negative score.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
)

from evenshelf import limits
from evenshelf.functions.binding import expand_struct
from evenshelf.functions.numbers import desc_rounded
from evenshelf.functions.text import STOP_WORDS, extract_terms, term_bag
from evenshelf.operators.keyed import top_k
from evenshelf.operators.skew import (
    join_null_safe,
    prepare_lookup_table,
    estimate_table_bytes,
    union_all,
)
from evenshelf.operators.tfidf import document_frequency, term_frequency
from evenshelf.scratch import materialize_measuring

SCORE_DECIMALS = 9
_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class Searches:
    """Tokenized, materialized queries with size statistics, ready to join to an index."""

    bags: DataFrame
    n_queries: int
    n_bytes: int

    @classmethod
    def of(
        cls, queries: DataFrame, stop_words: Collection[str] = STOP_WORDS
    ) -> "Searches":
        """Build from a DataFrame with ``query_id`` and ``query_text`` columns."""
        # Queries are too short to justify the Python worker startup cost of ``count_terms``.
        bag = term_bag(extract_terms(col("query_text"), stop_words))
        return cls._measure(queries.select("query_id", expand_struct(bag)))

    @classmethod
    def _measure(cls, bags: DataFrame) -> "Searches":
        return cls(*materialize_measuring(bags, count("*"), estimate_table_bytes(bags)))

    def subset(self, query_ids: DataFrame) -> "Searches":
        """Return the queries whose ``query_id`` appears in ``query_ids``."""
        return self._measure(
            self.bags.join(query_ids.distinct(), "query_id", "left_semi")
        )

    def vocabulary(self) -> DataFrame:
        """Return the distinct ``term`` values across all queries."""
        return self._for_join(
            self.bags.select(explode("terms").alias("term")).distinct()
        )

    def terms(self) -> DataFrame:
        """Return one row per query and distinct term, with its count as ``n_in_query``."""
        n_in_query = col("n").cast("int").alias("n_in_query")
        return self._for_join(
            term_frequency(self.bags).select("query_id", "term", n_in_query)
        )

    def for_each(self, df: DataFrame) -> DataFrame:
        """Cross-join ``df`` with every ``query_id``.

        The IDs are joined as bounded-size arrays and exploded within each partition, so the
        expanded rows are never shuffled here.
        """
        return self._unpack(self._for_each_batch(df))

    def answer_each(self, df: DataFrame, results: DataFrame, key: str) -> DataFrame:
        """Like ``for_each``, adding ``_answer`` from ``results`` by query and ``key``, or null.

        A batch's results fit in one small map, so rows are shuffled once per batch, not per query.
        """
        results_by_query = map_from_entries(collect_list(struct("query_id", "_answer")))
        result_maps = results.groupBy(key, self._batch()).agg(
            results_by_query.alias("_answers")
        )
        joined = join_null_safe(
            self._for_each_batch(df), result_maps, [key, "_batch"], "left"
        )
        result = try_element_at("_answers", "query_id")
        return self._unpack(joined).withColumn("_answer", result).drop("_answers")

    @property
    def _n_batches(self) -> int:
        return self.n_queries // _QUERIES_PER_BATCH + 1

    def _batch(self) -> Column:
        return pmod(F.hash("query_id"), lit(self._n_batches)).alias("_batch")

    def _for_each_batch(self, df: DataFrame) -> DataFrame:
        batch_ids = sequence(lit(0), lit(self._n_batches - 1))
        return df.withColumn("_batch", explode(batch_ids))

    def _unpack(self, batched: DataFrame) -> DataFrame:
        batches = self.bags.groupBy(self._batch()).agg(
            collect_list("query_id").alias("_ids")
        )
        with_ids = batched.join(self._for_join(batches), "_batch")
        return with_ids.withColumn("query_id", explode("_ids")).drop("_batch", "_ids")

    def _for_join(self, df: DataFrame) -> DataFrame:
        """Choose a join strategy for a table derived from ``bags``.

        Such tables have at most one narrow row per query or term, so ``n_bytes`` is a size proxy.
        """
        can_broadcast = self.n_bytes <= limits.max_broadcast_bytes(df.sparkSession)
        return broadcast(df) if can_broadcast else prepare_lookup_table(df)


def score_sort_order(key: str) -> list[Column]:
    """Return the sort order for search results: score descending, then key ascending."""
    return [desc_rounded("score", SCORE_DECIMALS), asc(key)]


def score_matches(
    index: DataFrame, searches: Searches, keys: Sequence[str]
) -> DataFrame:
    """Compute ``score`` and ``n_matched`` for each query-document pair that shares a term."""
    score = F.sum(col("weight") * col("n_in_query"))
    return (
        index.join(searches.terms(), "term")
        .groupBy("query_id", *keys)
        .agg(score.alias("score"), count("*").cast("int").alias("n_matched"))
    )


def score_all_documents(
    index: DataFrame, documents: DataFrame, searches: Searches, key: str
) -> DataFrame:
    """Return one row per document and query, with the document's columns and its ``score``."""
    scores = score_matches(index, searches, [key]).withColumnRenamed("score", "_answer")
    scored = searches.answer_each(documents, scores, key)
    return scored.withColumn("score", coalesce("_answer", lit(0.0))).drop("_answer")


def search_top_k(
    index: DataFrame, documents: DataFrame, searches: Searches, key: str, k: int
) -> DataFrame:
    """Return the top ``k`` documents per query: query_id, ``key``, score, n_matched and rank."""
    return rank_overall(
        score_matches(index, searches, [key]), documents, searches, key, k
    )


def rank_overall(
    matches: DataFrame, documents: DataFrame, searches: Searches, key: str, k: int
) -> DataFrame:
    """Like ``search_top_k``, but from already scored matches. Unmatched documents score 0."""
    matches, n_negative = materialize_measuring(matches, _count_negative_scores())
    document_keys = documents.select(key)
    unmatched = [searches.for_each(document_keys.orderBy(key).limit(k))]

    # Ties go to the lowest key, so an unmatched document beyond the first k keys can only rank if
    # one of those has a negative score. That requires a term present in every document, so listing
    # all documents for those queries costs no more than that term's postings list.
    if n_negative:
        negative_query_ids = matches.where(col("score") < 0).select("query_id")
        unmatched.append(searches.subset(negative_query_ids).for_each(document_keys))
    return _rank_with_unmatched(matches, unmatched, ["query_id"], key, k)


def search_top_k_per_group(
    index: DataFrame,
    documents: DataFrame,
    searches: Searches,
    key: str,
    group: str,
    k: int = 1,
    within: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` documents per query and group, as in ``search_top_k``.

    ``within`` restricts the search to the given (query_id, group) pairs, and ``carry`` lists extra
    columns of ``documents`` to return. Only groups that match a query are ranked for it. The rest
    default to their lowest-key documents, which are replicated per query after the last shuffle.
    """
    matches = score_matches(index, searches, [group, key])
    return rank_per_group(matches, documents, searches, key, group, k, within, carry)


def rank_per_group(
    matches: DataFrame,
    documents: DataFrame,
    searches: Searches,
    key: str,
    group: str,
    k: int = 1,
    within: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Like ``search_top_k_per_group``, but from scored matches. Unmatched documents score 0."""
    partition_keys = ["query_id", group]
    group_docs = documents.select(group, key, *carry)
    first_k_docs = top_k(group_docs, [group], [key], k)
    if within is not None:
        within = prepare_lookup_table(within.select(*partition_keys).distinct())
        matches = matches.join(within, partition_keys, "left_semi")
    matches, n_negative = materialize_measuring(matches, _count_negative_scores())

    def join_to_queries(candidates: DataFrame, query_groups: DataFrame) -> DataFrame:
        return join_null_safe(
            candidates.select(group, key), query_groups, [group], "inner"
        )

    groups_to_rank = (
        matches.select(*partition_keys).distinct() if within is None else within
    )
    unmatched = [join_to_queries(first_k_docs, groups_to_rank)]
    if n_negative:
        negative_groups = (
            matches.where(col("score") < 0).select(*partition_keys).distinct()
        )
        unmatched.append(
            join_to_queries(group_docs, prepare_lookup_table(negative_groups))
        )
    ranked = _rank_with_unmatched(matches, unmatched, partition_keys, key, k)
    if carry:
        ranked = ranked.join(group_docs.drop(group), key).select(
            *ranked.columns, *carry
        )
    if within is not None:
        return ranked

    result_list = collect_list(struct(*ranked.drop(*partition_keys).columns))
    results = ranked.groupBy(*partition_keys).agg(result_list.alias("_answer"))
    defaults = (
        _with_zero_scores(first_k_docs)
        .groupBy(group)
        .agg(result_list.alias("_default"))
    )
    joined = searches.answer_each(defaults, results, group)
    return joined.select(*partition_keys, inline(coalesce("_answer", "_default")))


def compute_term_coverage(
    bags: DataFrame, index: DataFrame, searches: Searches
) -> DataFrame:
    """Count the documents that contain, index and positively weight each query term."""
    query_terms = searches.vocabulary()
    doc_frequencies = document_frequency(bags).join(query_terms, "term", "left_semi")
    index_counts = (
        index.join(query_terms, "term", "left_semi")
        .groupBy("term")
        .agg(
            count("*").alias("n_kept"), count_if(col("weight") > 0).alias("n_positive")
        )
    )
    counts = doc_frequencies.withColumnRenamed("df", "n_holding").join(
        index_counts, "term", "left"
    )
    return searches.terms().join(counts, "term", "left").fillna(0)


def _count_negative_scores() -> Column:
    return count_if(col("score") < 0)


def _with_zero_scores(documents: DataFrame) -> DataFrame:
    return documents.withColumns({"score": lit(0.0), "n_matched": lit(0)})


def _rank_with_unmatched(
    matches: DataFrame,
    unmatched: Sequence[DataFrame],
    partition_keys: Sequence[str],
    key: str,
    k: int,
) -> DataFrame:
    """Rank ``matches`` with zero-score candidates. A document in both keeps its match score."""
    candidates = (
        matches.unionByName(_with_zero_scores(union_all(unmatched)))
        .groupBy(*partition_keys, key)
        .agg(F.sum("score").alias("score"), F.max("n_matched").alias("n_matched"))
    )
    return top_k(candidates, partition_keys, score_sort_order(key), k)
