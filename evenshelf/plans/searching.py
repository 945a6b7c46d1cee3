"""Search a saved index (newly built or refreshed) using the stop words it was built with.

These jobs read only the index folder and fail if it does not contain a complete index. ``queries``
is either a single query string or a DataFrame with query_id and query_text columns.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from evenshelf.operators import search
from evenshelf.operators.block_max import score_top_k_candidates
from evenshelf.operators.search import Searches
from evenshelf.operators.skew import prepare_lookup_table
from evenshelf.sources.index_store import SavedIndex
from evenshelf.sources.inverted_index import InvertedIndex

# Ranking modes for an inverted index: all books, books within each shelf, or whole shelves.
RANKINGS = BOOKS, BOOKS_PER_SHELF, SHELVES = "books", "books-per-shelf", "shelves"


def score_books(
    spark: SparkSession, index_folder: str, queries: str | DataFrame
) -> DataFrame:
    """Score every book against every query."""
    index, searches = _open(spark, index_folder, queries)
    documents = index.documents().select("entry_id", "shelf_url", "title")
    scored = search.score_all_documents(
        index.weights(), documents, searches, "entry_id"
    )
    return scored.select("query_id", *documents.columns, "score")


def best_books_by_shelf(
    spark: SparkSession, index_folder: str, queries: str | DataFrame, k: int = 1
) -> DataFrame:
    """Return the top ``k`` books per shelf for each query."""
    index, searches = _open(spark, index_folder, queries)
    top_k = search.search_top_k_per_group(
        index.weights(),
        index.documents(),
        searches,
        "entry_id",
        "shelf_url",
        k,
        carry=["title"],
    )
    return top_k.select("query_id", "shelf_url", "rank", "entry_id", "title", "score")


def best_shelves(
    spark: SparkSession, index_folder: str, queries: str | DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` shelves for each query. Requires an index built by a full run."""
    index, searches = _open(spark, index_folder, queries)
    top_k = search.search_top_k(
        index.shelf_weights(), index.shelves(), searches, "shelf_url", k
    )
    return top_k.select("query_id", "rank", "shelf_url", "score")


def invert_index(index: SavedIndex, output: str, ranking: str = BOOKS) -> InvertedIndex:
    """Save the current weights as an inverted index for one of ``RANKINGS``.

    Ranking shelves requires a full index.
    """
    if ranking not in RANKINGS:
        raise ValueError(f"unknown ranking {ranking!r}: use one of {RANKINGS}")
    snapshot = index.as_of_now()
    inverted = InvertedIndex(index.spark, output)
    stop_words = snapshot.stop_words()
    if ranking == SHELVES:
        shelves = snapshot.shelves().select("shelf_url")
        inverted.create(snapshot.shelf_weights(), shelves, "shelf_url", stop_words)
    else:
        books = snapshot.documents().select("entry_id", "shelf_url", "title")
        group_col = "shelf_url" if ranking == BOOKS_PER_SHELF else None
        inverted.create(
            snapshot.weights(), books, "entry_id", stop_words, within=group_col
        )
    return inverted


def best_of_inverted(
    spark: SparkSession, index_folder: str, queries: str | DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` books or shelves from an inverted index using block-max pruning.

    The result has query_id, rank, the columns of the index's ``owners`` table, score and n_matched.
    A books-per-shelf index returns the top ``k`` for each shelf.
    """
    index = InvertedIndex(spark, index_folder)
    searches = _searches(spark, queries, index.stop_words())
    documents = index.owners()
    matches = score_top_k_candidates(
        index.headers(searches.vocabulary()), index.read, searches, k
    )
    if "scope" in documents.columns:
        metadata_cols = documents.drop("entry_id", "scope").columns
        top_k = search.rank_per_group(
            matches, documents, searches, "entry_id", "scope", k, carry=metadata_cols
        )
    else:
        ranked = search.rank_overall(
            matches.drop("scope"), documents, searches, "entry_id", k
        )
        top_k = documents.join(prepare_lookup_table(ranked), "entry_id")
    return top_k.select(
        "query_id", "rank", *documents.drop("scope").columns, "score", "n_matched"
    )


def _open(
    spark: SparkSession, index_folder: str, queries: str | DataFrame
) -> tuple[SavedIndex, Searches]:
    index = SavedIndex(spark, index_folder).as_of_now()
    return index, _searches(spark, queries, index.stop_words())


def _searches(
    spark: SparkSession, queries: str | DataFrame, stop_words: Collection[str]
) -> Searches:
    if isinstance(queries, str):
        queries = spark.sql(
            "SELECT 0L AS query_id, :text AS query_text", {"text": queries}
        )
    return Searches.of(queries, stop_words)
