"""Shelf-level queries: concatenated texts, title maps, overlap and incremental updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, min_by

from evenshelf.functions.clock import utc_date
from evenshelf.operators import combine, keyed, sharing
from evenshelf.plans import updating
from evenshelf.plans.indexing import index_texts
from evenshelf.queries import inputs
from evenshelf.scratch import new_scratch_path
from evenshelf.sources.tables import read_table, save

MIDDLE_DAY = date(2024, 3, 12)


def combine_shelf_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each shelf's books as one concatenated text and return its size and checksum."""
    texts = read_table(spark, data_dir, "shelf_texts")
    parts = combine.combine_texts(texts, "shelf_url", "entry_id", "body", order=["pos"])
    return combine.summarize_combined_texts(
        save(parts, new_scratch_path(spark, "combined")), "shelf_url"
    )


def shelf_title_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a map of book ID to last title for each shelf and return the saved entries."""
    texts = read_table(spark, data_dir, "shelf_texts")
    title_maps = keyed.to_maps(
        texts, ["shelf_url"], "book_id", "title", order=["pos", "entry_id"]
    )
    saved_maps = save(title_maps, new_scratch_path(spark, "title-maps"))
    return saved_maps.select(
        "shelf_url", explode("entries").alias("book_id", "title"), "map_size"
    )


def shelf_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shelf pairs that share books and therefore duplicate loading and indexing work."""
    return sharing.compute_shelf_overlap(read_table(spark, data_dir, "shelf_texts"))


def shelf_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of shelves that share books; each can be placed independently."""
    return sharing.find_shelf_families(read_table(spark, data_dir, "shelf_texts"))


def select_changed_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries of the shelves referenced in the change feed."""
    changed_shelves = read_table(spark, data_dir, "text_changes").select("shelf_url")
    entries = keyed.filter_by_keys(
        read_table(spark, data_dir, "shelf_texts"), changed_shelves
    )
    return entries.select("entry_id", "shelf_url", "pos", "book_id", "title")


def merge_text_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the shelf texts, merge in the change feed, and return all resulting entries."""
    store = updating.TextStore(spark, new_scratch_path(spark, "text-store"))
    store.create(read_table(spark, data_dir, "shelf_texts"))
    store.merge(read_table(spark, data_dir, "text_changes"))
    return store.read()


def refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the book index, reindex shelves affected by the change feed, and return all weights."""
    stop_words = inputs.stop_words(spark, data_dir)
    index_dir = new_scratch_path(spark, "index")
    index = index_texts(inputs.texts(spark, data_dir), stop_words, index_dir)
    updating.refresh_index(index, read_table(spark, data_dir, "text_changes"))
    is_rebuilt = (col("version") > 0).alias("rebuilt")
    return index.weights().select("entry_id", "term", "shelf_url", "weight", is_rebuilt)


def refresh_shelf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full index, refresh it from the change feed, and return all shelf-level weights."""
    stop_words = inputs.stop_words(spark, data_dir)
    index_dir = new_scratch_path(spark, "index")
    index = index_texts(inputs.texts(spark, data_dir), stop_words, index_dir, full=True)
    updating.refresh_index(index, read_table(spark, data_dir, "text_changes"))
    return index.shelf_weights()


def compact_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a book index in three batches, compact it, and summarize each stored document."""
    stop_words = inputs.stop_words(spark, data_dir)
    index_dir = new_scratch_path(spark, "index")
    index = index_texts(inputs.texts(spark, data_dir), stop_words, index_dir)
    changes = read_table(spark, data_dir, "text_changes")
    day = utc_date("changed_at")
    for batch_filter in (day < MIDDLE_DAY, day == MIDDLE_DAY, day > MIDDLE_DAY):
        updating.refresh_index(index, changes.where(batch_filter))

    compacted_tables = updating.compact_index(
        index, new_scratch_path(spark, "compacted")
    ).tables
    summaries = (
        compacted_tables.read("weights")
        .groupBy("entry_id")
        .agg(
            count("*").cast("int").alias("n_terms"),
            F.sum(F.abs("weight")).alias("abs_weight"),
            min_by("term", "rank").alias("top_term"),
        )
    )
    documents = compacted_tables.read("documents").select(
        "entry_id", "shelf_url", "title"
    )
    return documents.join(summaries, "entry_id", "left").fillna(
        0, ["n_terms", "abs_weight"]
    )
