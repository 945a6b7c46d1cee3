"""Readers and writers for manifest and ID list text files, with one shelf per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    right,
)

from evenshelf.functions.lines import escape_to_single_line
from evenshelf.operators.keyed import ValidationResult
from evenshelf.operators.manifest import parse_id_lists, parse_manifest
from evenshelf.operators.skew import with_offset
from evenshelf.scratch import materialize


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line under ``folder`` as a unique ``line_id``, ``file_name`` and ``line_text``."""
    return _scan_text_files(spark, folder).drop("split_start")


def read_lines_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_lines``, but assign consecutive line IDs from 0 in file name order."""
    lines = materialize(_scan_text_files(spark, folder))
    numbered_lines = with_offset(
        lines, [], ["file_name", "split_start", "line_id"], "place"
    )
    return numbered_lines.select(
        col("place").alias("line_id"), "file_name", "line_text"
    )


def read_manifest(spark: SparkSession, folder: str) -> ValidationResult:
    """Return the parsed manifest in ``folder`` and its malformed lines."""
    return parse_manifest(read_lines(spark, folder))


def read_id_lists(spark: SparkSession, folder: str) -> ValidationResult:
    """Return the parsed ID lists in ``folder`` and the malformed lines."""
    return parse_id_lists(read_lines(spark, folder))


def write_lines(lines: DataFrame, folder: str, order: str) -> None:
    """Write ``line_text`` to a new directory, sorted by ``order`` across files in name order."""
    lines.orderBy(order).select(escape_to_single_line(col("line_text"))).write.text(
        folder
    )


def restore_line_files(lines: DataFrame, folder: str) -> None:
    """Write a table of lines back to text files, partitioned by the original ``file_name``.

    Each file becomes a directory. A file too large for one task is split into consecutive parts.
    """
    # File names are arbitrary, so truncate and sanitize them to be valid on any file system.
    sanitized_name = regexp_replace(right("file_name", lit(100)), "[^A-Za-z0-9.-]", "_")
    repartitioned = lines.withColumn("file", sanitized_name).repartitionByRange(
        "file", "line_id"
    )
    sorted_lines = repartitioned.sortWithinPartitions("file", "line_id")
    escaped_lines = sorted_lines.select("file", escape_to_single_line(col("line_text")))
    escaped_lines.write.partitionBy("file").text(folder)


def _scan_text_files(spark: SparkSession, folder: str) -> DataFrame:
    # A split is always read in the same order, so line IDs are stable across task retries.
    return spark.read.text(folder, recursiveFileLookup=True).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )
