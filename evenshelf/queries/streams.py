"""Streaming jobs, each backfilled from a stored table in several batches with restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from evenshelf.operators.tfidf import fit_vocabulary
from evenshelf.queries import inputs
from evenshelf.scratch import new_scratch_path
from evenshelf.sources.tables import read_table, read_table_repartitioned
from evenshelf.streaming.catalog import MirrorStateJob, ShelfWeightsJob
from evenshelf.streaming.inbox import replay, replay_lines
from evenshelf.streaming.packing import QueuePackingJob
from evenshelf.streaming.texts import (
    DocumentFrequencyJob,
    FileTermsJob,
    StandingQueriesJob,
)
from evenshelf.streaming.totals import ShelfSizesJob, TransformerLoadsJob


def stream_shelf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update line, book and byte counts per shelf as manifest files arrive."""
    job = ShelfWeightsJob(spark, new_scratch_path(spark, "shelf-weights"))
    replay_lines(job, read_table(spark, data_dir, "manifest_lines"))
    return job.result()


def stream_mirror_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest state of each mirror file from out-of-order probes."""
    job = MirrorStateJob(spark, new_scratch_path(spark, "mirror-state"))
    replay(
        job, read_table(spark, data_dir, "mirror_listing"), F.hash("url", "checked_at")
    )
    return job.result()


def stream_file_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms in each book file on arrival, so indexing does not need the raw text."""
    job = FileTermsJob(
        spark, new_scratch_path(spark, "file-terms"), inputs.rules(spark, data_dir)
    )
    files = read_table_repartitioned(spark, data_dir, "book_files")
    replay(job, files, unix_micros("modified_at"))
    return job.result()


def stream_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each term's document frequency and IDF as books arrive."""
    stop_words = inputs.stop_words(spark, data_dir)
    job = DocumentFrequencyJob(
        spark, new_scratch_path(spark, "frequencies"), stop_words
    )
    replay(job, inputs.texts(spark, data_dir), unix_micros("loaded_at"))
    return job.result()


def stream_standing_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each saved query's top ten hits among books that arrive after the training set."""
    texts = inputs.texts(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    vocabulary = fit_vocabulary(
        texts.where(inputs.is_training_text()), "body", stop_words
    )
    queries = read_table(spark, data_dir, "search_queries")
    job = StandingQueriesJob(
        new_scratch_path(spark, "standing"), queries, vocabulary, stop_words
    )
    replay(job, texts.where(~inputs.is_training_text()), unix_micros("loaded_at"))
    return job.result()


def stream_pack_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item to a bin on arrival (online bin packing)."""
    job = QueuePackingJob(
        spark, new_scratch_path(spark, "packer"), inputs.BATCH_BYTES, inputs.NUM_WORKERS
    )
    replay(job, read_table(spark, data_dir, "weighted_items"), col("item_id"))
    return job.result()


def stream_text_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update shelf sizes from the change feed's inserts, moves and deletes."""
    job = ShelfSizesJob(spark, new_scratch_path(spark, "shelf-sizes"))
    job.start_from(read_table(spark, data_dir, "shelf_texts"))
    replay(job, read_table(spark, data_dir, "text_changes"), col("change_id"))
    return job.result()


def stream_transformer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly load per transformer, handling late, duplicate and corrected readings."""
    job = TransformerLoadsJob(spark, new_scratch_path(spark, "hourly-loads"))
    replay(
        job, read_table(spark, data_dir, "meter_readings"), unix_micros("received_at")
    )
    return job.result()
