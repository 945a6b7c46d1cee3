"""Streaming jobs that compute term counts, document frequencies and search scores for books."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, array_distinct, col, count, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from evenshelf.functions.text import STOP_WORDS, extract_terms
from evenshelf.operators import search, tfidf
from evenshelf.operators.keyed import get_latest_by_timestamp, top_k
from evenshelf.scratch import materialize
from evenshelf.sources.rules import TextRules
from evenshelf.sources.versioned import TableSpec
from evenshelf.streaming.jobs import StreamJob


class FileTermsJob(StreamJob):
    """Compute term counts (``n``) and frequencies (``tf``) per file from a stream of book files."""

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: TextRules = TextRules()
    ) -> None:
        super().__init__(spark, base_dir)
        self._rules = rules

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        bodies_df = stream.select(
            "url", self._rules.text_to_index(col("raw_bytes")).alias("body")
        )
        tf_df = tfidf.term_frequency(
            tfidf.count_terms(bodies_df, "body", self._rules.stop_words)
        )
        unreadable_df = stream.where(col("raw_bytes").isNull()).drop("raw_bytes")
        return {
            "counts": self._append(tf_df, "counts"),
            "unreadable": self._append(unreadable_df, "unreadable"),
        }

    def result(self) -> DataFrame:
        return self._appended("counts", "url string, term string, n long, tf double")

    def unreadable(self) -> DataFrame:
        """Return the files that arrived with null ``raw_bytes``."""
        return self._appended("unreadable", "url string, modified_at timestamp")


class DocumentFrequencyJob(StreamJob):
    """Maintain each term's document frequency, first_seen time and IDF from streamed book bodies.

    Each book also counts once towards a null sentinel term, so the document count is committed with
    the frequencies. IDF is computed at read time because every new book changes it for all terms.
    """

    TABLES = {
        "frequencies": TableSpec(
            "term string, df long, first_seen timestamp",
            lambda df: get_latest_by_timestamp(df, ["term"], "version"),
        )
    }

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        stop_words: Collection[str] = STOP_WORDS,
    ) -> None:
        super().__init__(spark, base_dir)
        self._stop_words = stop_words

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        terms = array_distinct(extract_terms(col("body"), self._stop_words))
        term_col = explode(array_append(terms, lit(None).cast("string"))).alias("term")
        counts_df = (
            stream.select("loaded_at", term_col)
            .groupBy("term")
            .agg(count("*").alias("df"), F.min("loaded_at").alias("first_seen"))
        )
        return {
            "frequencies": self._commit_each_batch(
                counts_df, lambda df: {"frequencies": df}
            )
        }

    def result(self) -> DataFrame:
        counts_df = self.tables.read("frequencies")
        n_documents = counts_df.where(col("term").isNull()).select("df").scalar()
        terms_df = counts_df.where(col("term").isNotNull())
        return terms_df.withColumn("idf", tfidf.idf(n_documents, col("df")))


class StandingQueriesJob(StreamJob):
    """Maintain the top ``k`` hits per saved query over streamed books, using a fixed vocabulary."""

    def __init__(
        self,
        base_dir: str,
        queries_df: DataFrame,
        vocabulary: tfidf.Vocabulary,
        stop_words: Collection[str] = STOP_WORDS,
        k: int = 10,
    ) -> None:
        hits_spec = TableSpec(
            "query_id long, rank int, entry_id long, score double", self._best
        )
        super().__init__(queries_df.sparkSession, base_dir, hits=hits_spec)
        self._searches = search.Searches.of(queries_df, stop_words)
        self._vocabulary = vocabulary
        self._stop_words = stop_words
        self._k = k

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        counts_df = tfidf.count_terms(
            stream.select("entry_id", "body"), "body", self._stop_words
        )
        return {"hits": self._commit_each_batch(counts_df, self._new_hits)}

    def result(self) -> DataFrame:
        return self.tables.read("hits")

    def _new_hits(self, counts_df: DataFrame) -> dict[str, DataFrame]:
        weights_df = tfidf.apply_tf_idf(
            materialize(counts_df), "entry_id", self._vocabulary
        )
        matches_df = search.score_matches(weights_df, self._searches, ["entry_id"])
        return {
            "hits": self._best(
                matches_df.where(F.round("score", search.SCORE_DECIMALS) > 0)
            )
        }

    def _best(self, hits_df: DataFrame) -> DataFrame:
        return top_k(
            hits_df, ["query_id"], search.score_sort_order("entry_id"), self._k
        )
