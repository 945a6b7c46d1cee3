"""Top-k search that skips posting blocks which cannot contain a top-k match.

This is MaxScore (Turtle and Flood, 1995) on the block maxima of Ding and Suel (2011), implemented
as a few joins over all queries at once. Documents are ranked within their ``scope``, such as a
shelf or the whole corpus, giving one ranking per (query, scope) pair. The results are exact.

1. Each term's highest-weight blocks give a score threshold (the ``bar`` column) that at least
   ``k`` documents are guaranteed to reach.
2. A query's terms are ordered by their maximum contribution. A document can reach the threshold
   only if its weight for its highest-impact term, plus the upper bounds of all lower-impact terms,
   does. A block whose maximum weight fails that test yields no candidates and is skipped.
3. To score the candidates in full, only the blocks whose id ranges contain them are read.

A common term has a low weight everywhere, so most of its many blocks are skipped. A (query, scope)
pair with too few blocks to prune gets no threshold, and its blocks are read once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from evenshelf.operators.keyed import top_k
from evenshelf.operators.search import SCORE_DECIMALS, Searches
from evenshelf.operators.skew import prepare_lookup_table
from evenshelf.scratch import materialize

# Expands each row that references a block into one row per posting (entry_id, weight) in it.
BlockReader = Callable[[DataFrame], DataFrame]

# Scores that are equal to SCORE_DECIMALS places tie, so keep the threshold safely below them.
_SCORE_TOLERANCE = 10.0 ** (1 - SCORE_DECIMALS)
_NO_THRESHOLD = float("-inf")
_LIST = ["term", "scope"]
_CONTEST = ["query_id", "scope"]
_BLOCK_COLUMNS = ["query_id", *_LIST, "n_in_query", "bar", "block"]


def score_top_k_candidates(
    headers: DataFrame, read_blocks: BlockReader, searches: Searches, k: int
) -> DataFrame:
    """Score like ``score_matches``, but guarantee only the top ``k`` matches per query and scope.

    ``headers`` lists each query term's blocks in every scope, with their first_entry, last_entry,
    min_weight and max_weight. A (query, scope) pair with no positive threshold keeps all matches.
    """
    headers = materialize(headers)
    min_id = F.min("first_entry").cast("double")
    max_id = F.max("last_entry").cast("double")
    term_stats = prepare_lookup_table(
        headers.groupBy(*_LIST).agg(
            greatest(F.max("max_weight"), lit(0.0)).alias("most"),
            least(F.min("min_weight"), lit(0.0)).alias("least"),
            count("*").alias("n_blocks"),
            min_id.alias("origin"),
            ((max_id - min_id) / count("*") + 1).alias("stride"),
        )
    )
    terms = _with_score_thresholds(
        term_stats.join(searches.terms(), "term"), headers, read_blocks, k
    )

    candidate_blocks = headers.join(terms, _LIST).where(
        _may_reach_threshold("max_weight")
    )
    candidate_blocks = materialize(candidate_blocks.select(*_BLOCK_COLUMNS, "weaker"))
    candidates = read_blocks(candidate_blocks.where(col("bar") > 0)).where(
        _may_reach_threshold("weight")
    )
    lookups = candidates.select(*_CONTEST, "entry_id").distinct().join(terms, _CONTEST)
    required_blocks = (
        candidate_blocks.select(*_BLOCK_COLUMNS)
        .union(_find_containing_blocks(lookups, headers, term_stats))
        .distinct()
    )

    score = F.sum(col("weight") * col("n_in_query"))
    grouped_postings = read_blocks(required_blocks).groupBy(
        *_CONTEST, "entry_id", "bar"
    )
    # Non-candidate documents may get a partial score, but it never reaches the threshold.
    matches = grouped_postings.agg(
        score.alias("score"), count("*").cast("int").alias("n_matched")
    )
    return matches.where(col("score") >= col("bar")).drop("bar")


def _with_score_thresholds(
    terms: DataFrame, headers: DataFrame, read_blocks: BlockReader, k: int
) -> DataFrame:
    """Add the score threshold (``bar``) and the upper bound of lower-impact terms (``weaker``)."""
    query_tf = col("n_in_query")
    query_window = Window.partitionBy(*_CONTEST)
    impact_window = query_window.orderBy(query_tf * col("most"), "term")
    preceding_window = impact_window.rowsBetween(Window.unboundedPreceding, -1)
    terms = prepare_lookup_table(
        terms.withColumns(
            {
                "weaker": coalesce(
                    F.sum(query_tf * col("most")).over(preceding_window), lit(0.0)
                ),
                "worst": F.sum(query_tf * col("least")).over(query_window),
                "can_skip": F.max("n_blocks").over(query_window) > k,
            }
        )
    )
    prunable_terms = terms.where("can_skip")
    prunable_headers = headers.join(prunable_terms, _LIST, "left_semi")
    top_blocks = top_k(
        prunable_headers, _LIST, [desc("max_weight"), "block"], k
    ).select(*_LIST, "block")
    # Terms not seen in these blocks may have negative weights, so assume their minimum.
    lower_bound = (
        F.min("worst")
        + F.sum(query_tf * (col("weight") - col("least")))
        - _SCORE_TOLERANCE
    )
    grouped_postings = (
        read_blocks(top_blocks)
        .join(prunable_terms, _LIST)
        .groupBy(*_CONTEST, "entry_id")
    )
    top_docs = top_k(
        grouped_postings.agg(lower_bound.alias("bar")), _CONTEST, [desc("bar")], k
    )
    thresholds = top_docs.where((col("rank") == k) & (col("bar") > 0)).select(
        *_CONTEST, "bar"
    )
    return prepare_lookup_table(
        thresholds.join(terms, _CONTEST, "right").fillna(_NO_THRESHOLD, "bar")
    )


def _may_reach_threshold(weight_col: str) -> Column:
    return col(weight_col) * col("n_in_query") + col("weaker") >= col("bar")


def _find_containing_blocks(
    lookups: DataFrame, headers: DataFrame, term_stats: DataFrame
) -> DataFrame:
    """Range-join entries to blocks as an equi-join, using as many id buckets as a term has blocks."""

    def get_bucket(entry_col: str) -> Column:
        return floor((col(entry_col) - col("origin")) / col("stride"))

    buckets = explode(sequence(get_bucket("first_entry"), get_bucket("last_entry")))
    ranges = headers.join(term_stats, _LIST).select(
        *headers.columns, buckets.alias("stretch")
    )
    joined = lookups.withColumn("stretch", get_bucket("entry_id")).join(
        ranges, [*_LIST, "stretch"]
    )
    is_in_range = col("entry_id").between(col("first_entry"), col("last_entry"))
    return joined.where(is_in_range).select(*_BLOCK_COLUMNS)
