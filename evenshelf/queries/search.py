"""Queries that run the saved searches against the shelf texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenshelf.operators import search, tfidf
from evenshelf.operators.keyed import filter_by_keys
from evenshelf.plans import searching
from evenshelf.plans.indexing import index_texts
from evenshelf.plans.updating import refresh_index
from evenshelf.queries import inputs
from evenshelf.scratch import materialize, new_scratch_path
from evenshelf.sources.inverted_index import InvertedIndex
from evenshelf.sources.tables import read_table

TOP_K = 10
TOP_K_PER_LEVEL = 3


def search_saved_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the book index, then read it back to score every book against every search."""
    stop_words = inputs.stop_words(spark, data_dir)
    index_dir = new_scratch_path(spark, "index")
    index_texts(inputs.texts(spark, data_dir), stop_words, index_dir)
    return searching.score_books(
        spark, index_dir, read_table(spark, data_dir, "search_queries")
    )


def search_refreshed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the book index, refresh it from the change feed, and return the top books per shelf."""
    stop_words = inputs.stop_words(spark, data_dir)
    index_dir = new_scratch_path(spark, "index")
    index = index_texts(inputs.texts(spark, data_dir), stop_words, index_dir)
    refresh_index(index, read_table(spark, data_dir, "text_changes"))
    queries = read_table(spark, data_dir, "search_queries")
    return searching.best_books_by_shelf(spark, index_dir, queries).drop("rank")


def best_book_per_shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book with the highest TF-IDF score for each search and shelf."""
    term_counts, searches = inputs.load_term_counts_and_searches(
        spark, data_dir, "shelf_url"
    )
    entries = read_table(spark, data_dir, "shelf_texts")
    index = tfidf.tf_idf_within_groups(
        term_counts, "entry_id", "shelf_url", only=searches.vocabulary()
    )
    hits = search.search_top_k_per_group(
        index, entries, searches, "entry_id", "shelf_url", carry=["title"]
    )
    return hits.select("query_id", "shelf_url", "entry_id", "title", "score")


def best_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten shelves by TF-IDF score for each search."""
    stop_words = inputs.stop_words(spark, data_dir)
    searches = inputs.load_searches(spark, data_dir, stop_words)
    return _rank_top_shelves(spark, data_dir, searches, stop_words, TOP_K)


def best_books_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten books across the corpus for each search."""
    term_counts, searches = inputs.load_term_counts_and_searches(spark, data_dir)
    index = tfidf.tf_idf(term_counts, "entry_id")
    entries = read_table(spark, data_dir, "shelf_texts")
    hits = search.search_top_k(index, entries, searches, "entry_id", TOP_K)
    return hits.select("query_id", "rank", "entry_id", "score", "n_matched")


def search_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten books for each search, using an inverted index with block pruning."""
    term_counts = inputs.bags(spark, data_dir)
    postings_dir = new_scratch_path(spark, "postings")
    weights = tfidf.tf_idf(term_counts, "entry_id")
    stop_words = inputs.stop_words(spark, data_dir)
    InvertedIndex(spark, postings_dir).create(
        weights, term_counts.select("entry_id"), "entry_id", stop_words
    )
    queries = read_table(spark, data_dir, "search_queries")
    return searching.best_of_inverted(spark, postings_dir, queries, TOP_K)


def search_inverted_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full index, invert it at shelf level, and return the top ten shelves per search."""
    stop_words = inputs.stop_words(spark, data_dir)
    postings_dir = new_scratch_path(spark, "postings")
    texts = inputs.texts(spark, data_dir)
    index = index_texts(texts, stop_words, new_scratch_path(spark, "index"), full=True)
    searching.invert_index(index, postings_dir, searching.SHELVES)
    queries = read_table(spark, data_dir, "search_queries")
    hits = searching.best_of_inverted(spark, postings_dir, queries, TOP_K)
    return hits.select("query_id", "rank", "shelf_url", "score")


def search_inverted_per_shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top book per search and shelf, pruning most index blocks of large shelves."""
    stop_words = inputs.stop_words(spark, data_dir)
    postings_dir = new_scratch_path(spark, "postings")
    index = index_texts(
        inputs.texts(spark, data_dir), stop_words, new_scratch_path(spark, "index")
    )
    searching.invert_index(index, postings_dir, searching.BOOKS_PER_SHELF)
    queries = read_table(spark, data_dir, "search_queries")
    hits = searching.best_of_inverted(spark, postings_dir, queries, k=1)
    return hits.select("query_id", "shelf_url", "entry_id", "title", "score")


def search_shelves_then_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three shelves per search and the top three books on each.

    Books are indexed only on shelves that rank in the top three for at least one search.
    """
    stop_words = inputs.stop_words(spark, data_dir)
    searches = inputs.load_searches(spark, data_dir, stop_words)
    top_shelves = materialize(
        _rank_top_shelves(
            spark, data_dir, searches, stop_words, TOP_K_PER_LEVEL
        ).withColumnsRenamed({"rank": "shelf_rank", "score": "shelf_score"})
    )
    texts = inputs.texts(spark, data_dir).select("entry_id", "shelf_url", "body")
    candidate_texts = filter_by_keys(texts, top_shelves.select("shelf_url"))
    term_counts = materialize(tfidf.count_terms(candidate_texts, "body", stop_words))
    index = tfidf.tf_idf_within_groups(
        term_counts, "entry_id", "shelf_url", only=searches.vocabulary()
    )
    top_books = search.search_top_k_per_group(
        index,
        term_counts,
        searches,
        "entry_id",
        "shelf_url",
        TOP_K_PER_LEVEL,
        within=top_shelves,
    )
    return top_books.join(top_shelves, ["query_id", "shelf_url"]).select(
        "query_id",
        "shelf_rank",
        col("rank").alias("book_rank"),
        "shelf_url",
        "shelf_score",
        "entry_id",
        col("score").alias("book_score"),
    )


def query_term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose poor results by reporting terms that are unknown, pruned or have weight <= 0."""
    term_counts, searches = inputs.load_term_counts_and_searches(
        spark, data_dir, "shelf_url"
    )
    index = tfidf.tf_idf_within_groups(
        term_counts, "entry_id", "shelf_url", only=searches.vocabulary()
    )
    return search.compute_term_coverage(term_counts, index, searches).select(
        "query_id", "term", "n_in_query", "n_holding", "n_kept", "n_positive"
    )


def _rank_top_shelves(
    spark: SparkSession,
    data_dir: str,
    searches: search.Searches,
    stop_words: tuple[str, ...],
    k: int,
) -> DataFrame:
    term_counts = tfidf.count_group_terms(
        inputs.texts(spark, data_dir), "shelf_url", "body", stop_words
    )
    index = tfidf.tf_idf_across_groups(term_counts, "shelf_url")
    shelves = read_table(spark, data_dir, "shelf_texts").select("shelf_url").distinct()
    hits = search.search_top_k(index, shelves, searches, "shelf_url", k)
    return hits.select("query_id", "rank", "shelf_url", "score")
