"""A text classifier, trained on shelved books, that predicts the shelf for a new book.

Each term has a weight (``vote``) for every shelf that contains it: the shelf's share of the term's
occurrences, times the log of the term's lift on that shelf relative to the corpus. A book is
assigned to the shelf with the highest score (``tally``), the sum of the weights of its terms.

To avoid scoring each book against every shelf, prediction uses branch and bound. Shelves are the
leaves of a tree in which each node stores every term's maximum weight in its subtree, so a node's
score is an upper bound for the shelves below it. A greedy descent finds a good shelf, and a second
descent visits only the other nodes that could match its score. The result is identical to that of
exhaustive scoring.

A term's weights for all children of a node are stored in a single row of ``forks``. Visiting a node
therefore joins and aggregates one row per term in the book, however many children contain the term.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    get,
    lit,
    log1p,
    posexplode,
    size,
    when,
)

from evenshelf.functions.numbers import floor_div, total
from evenshelf.functions.text import STOP_WORDS
from evenshelf.operators.keyed import top_k
from evenshelf.operators.skew import (
    TieredLookup,
    get_parallelism,
    prepare_lookup_table,
    estimate_table_bytes,
    with_join_hint,
    count_required_tasks,
    with_offset,
)
from evenshelf.operators.tfidf import count_terms, count_group_terms, term_frequency
from evenshelf.scratch import materialize, materialize_measuring
from evenshelf.sources.tables import save_tables

FAN_OUT = 16

# Integer weights make sums order-independent, so identical texts get identical suggestions.
_VOTE_SCALE = 1_000_000
_VOTE_BYTES = 8
_SPLITS_SCHEMA = "level int, parent long, term string, votes array<int>"
_SHELVES_SCHEMA = "shelf_url string, n_books long, node long"


@dataclass(frozen=True)
class Shelver:
    """A shelf classifier with term weights per tree level (``forks``) and level-0 ``shelves``."""

    forks: DataFrame
    shelves: DataFrame

    @property
    def votes(self) -> DataFrame:
        """Each term's weight (``vote``) per ``node`` that contains it, with level and parent."""
        votes = _explode_by_child(self.forks, "votes", "vote")
        return votes.select("level", "parent", "node", "term", col("vote").cast("long"))

    @classmethod
    def fit(
        cls,
        books: DataFrame,
        stop_words: Collection[str] = STOP_WORDS,
        fan_out: int = FAN_OUT,
    ) -> "Shelver":
        """Train on books with ``shelf_url`` and ``body``. ``fan_out`` does not affect results."""
        shelf_sizes = books.groupBy("shelf_url").agg(F.count("*").alias("n_books"))
        indexed_shelves = with_offset(
            materialize(shelf_sizes), [], ["shelf_url"], "node"
        )
        shelves, n_shelves = materialize_measuring(indexed_shelves, F.count("*"))
        n_levels = next(depth for depth in count(1) if fan_out**depth >= n_shelves)

        counts = count_group_terms(books, "shelf_url", "body", stop_words).dropna()
        shelf_totals = counts.groupBy("shelf_url").agg(F.sum("n").alias("on_shelf"))
        term_totals = counts.groupBy("term").agg(
            F.sum("n").alias("of_term"), F.count("*").alias("df")
        )
        term_totals = TieredLookup.of(term_totals, ["term"], "df")
        n_tokens, n_weights = (
            term_totals.table().agg(total("of_term"), total("df")).first()
        )
        shelf_share = col("n") / (col("of_term") + 1)
        lift = (col("n") / col("on_shelf")) / (col("of_term") / n_tokens)
        weight = ceil(shelf_share * log1p(lift) * _VOTE_SCALE).cast("int").alias("vote")
        ancestors = array(
            *(floor_div(col("node"), fan_out**level) for level in range(n_levels))
        )
        child_index = col("node") % fan_out
        max_weights = (
            F.max(when(child_index == i, col("vote")).otherwise(0))
            for i in range(fan_out)
        )
        node_weights = (
            term_totals.attach(counts)
            .join(
                prepare_lookup_table(shelf_totals.join(shelves, "shelf_url")),
                "shelf_url",
            )
            .select("term", "node", weight)
            .repartition(
                max(
                    get_parallelism(counts, n_weights),
                    count_required_tasks(counts, n_weights),
                ),
                "term",
            )
            .select("term", "vote", posexplode(ancestors).alias("level", "node"))
            .groupBy("level", floor_div(col("node"), fan_out).alias("parent"), "term")
            .agg(array(*max_weights).alias("votes"))
        )
        return cls(node_weights, shelves)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Shelver":
        """Load a saved model from ``path``."""
        node_weights = spark.read.schema(_SPLITS_SCHEMA).parquet(f"{path}/forks")
        return cls(
            node_weights, spark.read.schema(_SHELVES_SCHEMA).parquet(f"{path}/shelves")
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory at ``path``."""
        save_tables(
            path, forks=self.forks.sortWithinPartitions("level"), shelves=self.shelves
        )

    def suggest(
        self, books: DataFrame, stop_words: Collection[str] = STOP_WORDS
    ) -> DataFrame:
        """Predict a ``suggested_shelf`` for each book, keyed by entry_id, and drop its ``body``.

        Ties are broken by shelf URL. A book with only out-of-vocabulary terms falls back to the
        largest shelf, and a book with no terms gets null.
        """
        term_counts = materialize(count_terms(books, "body", stop_words))
        (fan_out,) = self.forks.select(size("votes")).first() or (1,)
        estimated_bytes = (
            estimate_table_bytes(self.forks.drop("votes"))
            + F.count("*") * fan_out * _VOTE_BYTES
        )
        level_sizes = self.forks.groupBy("level").agg(estimated_bytes).collect() or [
            (0, 0)
        ]
        weights_by_level = [
            with_join_hint(
                self.forks.where(col("level") == level).drop("level"), n_bytes
            )
            for level, n_bytes in sorted(level_sizes, reverse=True)
        ]
        candidates = _find_candidate_leaves(term_counts, weights_by_level, fan_out)

        shelf_urls = self.shelves.select("node", col("shelf_url").alias("winner"))
        predictions = (
            _best(candidates).join(shelf_urls, "node").select("entry_id", "winner")
        )
        largest_shelf = (
            self.shelves.orderBy(desc("n_books"), "shelf_url")
            .limit(1)
            .select("shelf_url")
        )
        suggestion = when(
            col("n_terms") > 0, coalesce("winner", largest_shelf.scalar())
        )
        return term_counts.join(predictions, "entry_id", "left").select(
            *books.drop("body").columns, suggestion.alias("suggested_shelf")
        )


def _find_candidate_leaves(
    term_counts: DataFrame, weights_by_level: list[DataFrame], fan_out: int
) -> DataFrame:
    """Return each book's greedy leaf ``node`` and any leaves with an equal or higher ``tally``."""
    term_counts = term_counts.select("entry_id", "n_terms", "terms", "counts")
    child_scores = array(
        *(F.sum(get("votes", child) * col("n")) for child in range(fan_out))
    )

    def descend_into(nodes: DataFrame) -> DataFrame:
        return term_counts.join(
            nodes.select("entry_id", col("node").alias("parent")), "entry_id"
        )

    def score_children(frontier: DataFrame, node_weights: DataFrame) -> DataFrame:
        weighted_terms = term_frequency(frontier).join(node_weights, ["term", "parent"])
        summed = weighted_terms.groupBy("entry_id", "parent").agg(
            child_scores.alias("tallies")
        )
        return _explode_by_child(summed, "tallies", "tally").select(
            "entry_id", "node", "tally"
        )

    frontier, skipped_by_level = (
        term_counts.withColumn("parent", lit(0).cast("long")),
        [],
    )
    for node_weights in weights_by_level:
        ranked = materialize(_best(score_children(frontier, node_weights), fan_out))
        skipped_by_level.append(ranked.where("rank > 1").drop("rank"))
        greedy_nodes = ranked.where("rank = 1").drop("rank")
        frontier = descend_into(greedy_nodes)

    lower_bounds = greedy_nodes.select("entry_id", col("tally").alias("bar"))
    candidates = None
    n_candidates = 0
    for node_weights, scores in zip(weights_by_level, skipped_by_level):
        if n_candidates:
            scores = scores.unionByName(
                score_children(descend_into(candidates), node_weights)
            )
        unpruned = (
            scores.join(lower_bounds, "entry_id").where("tally >= bar").drop("bar")
        )
        candidates, n_candidates = materialize_measuring(unpruned, F.count("*"))
    return greedy_nodes.unionByName(candidates)


def _explode_by_child(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per child ``node`` of ``parent`` with a positive value."""
    exploded = df.select("*", posexplode(array_col).alias("child", output_col)).where(
        col(output_col) > 0
    )
    return exploded.withColumn("node", col("parent") * size(array_col) + col("child"))


def _best(scores: DataFrame, k: int = 1) -> DataFrame:
    return top_k(scores, ["entry_id"], [desc("tally"), "node"], k)
