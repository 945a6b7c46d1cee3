"""Input loaders and settings shared across reports."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from evenshelf.functions.text import byte_length
from evenshelf.operators import tfidf
from evenshelf.operators.manifest import parse_id_lists, parse_manifest
from evenshelf.operators.search import Searches
from evenshelf.plans.cataloguing import Crawl
from evenshelf.scratch import materialize, new_scratch_path
from evenshelf.session import run_concurrently
from evenshelf.sources.line_files import restore_line_files
from evenshelf.sources.rules import TextRules
from evenshelf.sources.tables import read_table, read_table_repartitioned

SITE = "https://books.example"
MIRROR_ROOT = "http://mirror.example"
NUM_WORKERS = 16
BATCH_BYTES = 5_000_000

# Train/test cutoffs: models are trained on data before these timestamps and applied to the rest.
LIBRARY_SPLIT_TIME = datetime(2024, 3, 8, tzinfo=UTC)
METER_SPLIT_TIME = datetime(2024, 3, 9, tzinfo=UTC)


def rules(spark: SparkSession, data_dir: str) -> TextRules:
    """Load the stop words and markers."""
    return TextRules.from_table(read_table(spark, data_dir, "text_rules"))


def stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Load the stop words."""
    return rules(spark, data_dir).stop_words


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shelf entries and their bodies, repartitioned for text processing on all cores."""
    return read_table_repartitioned(spark, data_dir, "shelf_texts")


def is_training_text() -> Column:
    """Return a predicate matching entries loaded before the training cutoff."""
    return col("loaded_at") < lit(LIBRARY_SPLIT_TIME)


def bags(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return materialized term counts per entry, with entry_id and the given columns."""
    return _build_term_counts(spark, data_dir, columns, stop_words(spark, data_dir))


def load_term_counts_and_searches(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, Searches]:
    """Load term counts (see ``bags``) and saved searches, tokenized with the same rules."""
    excluded_words = stop_words(spark, data_dir)
    term_counts, searches = run_concurrently(
        spark,
        lambda: _build_term_counts(spark, data_dir, columns, excluded_words),
        lambda: load_searches(spark, data_dir, excluded_words),
    )
    return term_counts, searches


def load_searches(
    spark: SparkSession, data_dir: str, excluded_words: tuple[str, ...]
) -> Searches:
    """Load the saved searches with the given stop words removed."""
    return Searches.of(read_table(spark, data_dir, "search_queries"), excluded_words)


def compute_shelf_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entry count (``n_books``) and total body size (``n_bytes``) per shelf."""
    by_shelf = read_table(spark, data_dir, "shelf_texts").groupBy("shelf_url")
    return by_shelf.agg(
        count("*").alias("n_books"), F.sum(byte_length("body")).alias("n_bytes")
    )


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved manifest and return the valid rows."""
    return parse_manifest(read_table(spark, data_dir, "manifest_lines")).accepted


def id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved id lists and return the valid rows."""
    return parse_id_lists(read_table(spark, data_dir, "id_list_lines")).accepted


def export_line_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Recreate the text files a table of lines was imported from, and return their folder."""
    output_dir = new_scratch_path(spark, table_name)
    restore_line_files(read_table(spark, data_dir, table_name), output_dir)
    return output_dir


def fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored page fetches, repartitioned for link extraction on all cores."""
    return read_table_repartitioned(spark, data_dir, "wiki_pages")


def load_crawl(spark: SparkSession, data_dir: str) -> Crawl:
    """Load the stored pages and mirror probes."""
    probes = read_table(spark, data_dir, "mirror_listing")
    return Crawl(fetches(spark, data_dir), SITE, probes, MIRROR_ROOT)


def _build_term_counts(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...],
    excluded_words: tuple[str, ...],
) -> DataFrame:
    bodies = texts(spark, data_dir).select("entry_id", *columns, "body")
    return materialize(tfidf.count_terms(bodies, "body", excluded_words))
