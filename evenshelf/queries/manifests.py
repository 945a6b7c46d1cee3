"""Queries that read, audit and repair manifests, and load the files they reference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenshelf.functions.binding import expand_struct
from evenshelf.functions.text import byte_length
from evenshelf.operators import manifest
from evenshelf.operators.keyed import lookup_or_default
from evenshelf.operators.skew import get_parallelism
from evenshelf.plans import cataloguing, placing
from evenshelf.queries import inputs
from evenshelf.scratch import new_scratch_path
from evenshelf.sources.file_tables import TableMirror
from evenshelf.sources.tables import read_table, read_table_repartitioned

SHARD_BYTES = 262_144


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the manifest text files as a table and return one row per entry."""
    input_dir = inputs.export_line_files(spark, data_dir, "manifest_lines")
    manifest_df = cataloguing.import_manifest(
        spark, input_dir, new_scratch_path(spark, "manifest")
    )
    return manifest.explode_manifest_entries(manifest_df).select(
        "shelf_url",
        "pos",
        "book_id",
        "title",
        "file_url",
        col("n_bytes").alias("line_bytes"),
    )


def read_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the ID list text files and return each book ID with its shelf and position."""
    input_dir = inputs.export_line_files(spark, data_dir, "id_list_lines")
    id_lists = cataloguing.import_id_lists(
        spark, input_dir, new_scratch_path(spark, "id-lists")
    )
    return manifest.explode_id_lists(id_lists).select("shelf_url", "pos", "book_id")


def audit_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues per manifest line, as a check before a long run."""
    lines = read_table(spark, data_dir, "manifest_lines")
    return manifest.audit_manifest(lines, read_table(spark, data_dir, "book_files"))


def repair_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest with the correct file URL for each book and return a repair report."""
    return cataloguing.repair_manifest(
        read_table(spark, data_dir, "manifest_lines"),
        read_table(spark, data_dir, "mirror_listing"),
        inputs.MIRROR_ROOT,
        new_scratch_path(spark, "repaired"),
    )


def book_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first manifest title for each listed book, defaulting to ``unknown``."""
    book_ids = manifest.explode_id_lists(inputs.id_lists(spark, data_dir)).select(
        "book_id"
    )
    entries = manifest.explode_manifest_entries(inputs.manifest(spark, data_dir))
    return lookup_or_default(book_ids, entries, "title", ["line_id", "pos"], "unknown")


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text of each file in the manifest, or the reason it failed to load."""
    mirror = TableMirror(read_table(spark, data_dir, "book_files"))
    manifest_df = inputs.manifest(spark, data_dir)
    return cataloguing.load_texts(manifest_df, mirror, new_scratch_path(spark, "texts"))


def load_bucketed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full text of each file in the manifest from a copy bucketed by URL."""
    files = read_table(spark, data_dir, "book_files")
    mirror_dir = new_scratch_path(spark, "buckets")
    TableMirror.store(files, mirror_dir, get_parallelism(files))
    mirror = TableMirror.open(spark, mirror_dir)
    manifest_df = inputs.manifest(spark, data_dir)
    return cataloguing.load_texts(manifest_df, mirror, new_scratch_path(spark, "texts"))


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the body of each book file with its header and licence footer removed."""
    stripped = inputs.rules(spark, data_dir).strip(col("raw_bytes"))
    files = read_table_repartitioned(spark, data_dir, "book_files")
    return files.select("url", expand_struct(stripped))


def write_file_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the book files into size-bounded shards and read back each file's size and shard."""
    files = read_table(spark, data_dir, "book_files")
    sharded = placing.write_shards(
        files, new_scratch_path(spark, "shards"), SHARD_BYTES
    )
    return sharded.select("url", byte_length("raw_bytes").alias("n_bytes"), "shard")
