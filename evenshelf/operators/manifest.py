"""Parse, audit, repair and compute sizes for saved manifests and ID lists.

The input is a table of *lines* with a ``line_text`` column. A parsed *manifest* has one row per
well-formed line, with shelf_url, ``entries``, the entry count ``n_books`` and the stated
``n_bytes``. Lines with the same shelf_url form one shelf, and are not deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline_outer,
    lit,
    octet_length,
    posexplode_outer,
    size,
    struct,
    when,
)

from evenshelf.functions import lines as line_format
from evenshelf.functions.numbers import total
from evenshelf.functions.urls import is_book_file_url
from evenshelf.operators.catalog import with_files
from evenshelf.operators.keyed import ValidationResult, in_order, split_valid_rows
from evenshelf.operators.skew import prepare_lookup_table


def parse_manifest(lines: DataFrame) -> ValidationResult:
    """Parse lines into a manifest, rejecting malformed ones. Other columns pass through."""
    line_text = col("line_text")
    accepted, rejected = split_valid_rows(
        lines, when(~line_format.is_manifest_line(line_text), "malformed manifest line")
    )
    parsed_cols = {
        "shelf_url": line_format.shelf_url(line_text),
        "entries": line_format.entries(line_text),
        "n_books": line_format.count_entries(line_text),
        "n_bytes": line_format.stated_bytes(line_text),
    }
    return ValidationResult(
        accepted.withColumns(parsed_cols).drop("line_text"), rejected
    )


def parse_id_lists(lines: DataFrame) -> ValidationResult:
    """Parse lines into shelf_url and ``book_ids``, rejecting malformed ones."""
    line_text = col("line_text")
    accepted, rejected = split_valid_rows(
        lines, when(~line_format.is_id_list_line(line_text), "malformed id list line")
    )
    parsed_cols = {
        "shelf_url": line_format.shelf_url(line_text),
        "book_ids": line_format.book_ids(line_text),
    }
    return ValidationResult(
        accepted.withColumns(parsed_cols).drop("line_text"), rejected
    )


def explode_manifest_entries(manifest: DataFrame) -> DataFrame:
    """Return one row per entry, with its line's columns, ``pos``, book_id, title and file_url."""
    return (
        _explode_with_position(manifest, "entries", "entry")
        .select("*", "entry.*")
        .drop("entry")
    )


def explode_id_lists(id_lists: DataFrame) -> DataFrame:
    """Return one row per listed ID, with its line's columns, ``pos`` and book_id."""
    return _explode_with_position(id_lists, "book_ids", "book_id")


def shelf_sizes(manifest: DataFrame) -> DataFrame:
    """Aggregate n_lines, n_books and n_bytes per shelf. Also supports streaming DataFrames."""
    return manifest.groupBy("shelf_url").agg(
        count("*").alias("n_lines"),
        F.sum("n_books").alias("n_books"),
        F.sum("n_bytes").alias("n_bytes"),
    )


def audit_manifest(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Check each line for internal consistency and against ``files`` (url, raw_bytes).

    Counts entries, duplicate books, books paired with another book's file and files that cannot be
    loaded, and reports the stated and actual sizes. All metrics are null for a malformed line.
    """
    manifest = parse_manifest(lines).accepted
    line_cols = ["line_id", "shelf_url", "n_bytes"]
    file_sizes = files.select("url", octet_length("raw_bytes")).toDF("file_url", "size")
    n_entries = count("book_id")
    metrics = (
        manifest.select(*line_cols, inline_outer("entries"))
        .join(prepare_lookup_table(file_sizes), "file_url", "left")
        .groupBy(*line_cols)
        .agg(
            n_entries.alias("n_entries"),
            (n_entries - size(collect_set("book_id"))).alias("n_repeats"),
            count_if(~is_book_file_url(col("file_url"), col("book_id"))).alias(
                "n_mispaired"
            ),
            (n_entries - count("size")).alias("n_failed"),
            col("n_bytes").alias("stated_bytes"),
            total("size").alias("actual_bytes"),
        )
        .drop("n_bytes")
    )
    well_formed = col("shelf_url").isNotNull().alias("well_formed")
    audited = lines.select("line_id").join(metrics, "line_id", "left")
    return audited.select("line_id", well_formed, *metrics.columns[1:])


def plan_repairs(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Compare each entry's ``old_url`` with its book's preferred file and add the ``action``."""
    entries = explode_manifest_entries(manifest.select("line_id", "entries"))
    resolved = with_files(entries.withColumnRenamed("file_url", "old_url"), files)
    new_url = col("new_url")
    action = when(new_url.isNull(), "dropped").when(new_url == col("old_url"), "kept")
    return resolved.withColumnRenamed("file_url", "new_url").withColumn(
        "action", action.otherwise("replaced")
    )


def apply_repairs(manifest: DataFrame, repairs: DataFrame) -> DataFrame:
    """Rebuild lines with repaired entries and recomputed sizes, as line_id and line_text."""
    entry = struct("book_id", "title", col("new_url").alias("file_url"))
    repaired_entries = (
        repairs.where(col("new_url").isNotNull())
        .groupBy("line_id")
        .agg(
            in_order(entry, ["pos"]).alias("entries"), F.sum("n_bytes").alias("n_bytes")
        )
    )
    line_text = line_format.format_manifest_line(
        col("shelf_url"), coalesce("entries", array()), coalesce("n_bytes", lit(0))
    )
    lines = manifest.select("line_id", "shelf_url").join(
        repaired_entries, "line_id", "left"
    )
    return lines.select("line_id", line_text.alias("line_text"))


def _explode_with_position(
    df: DataFrame, array_col: str, element_col: str
) -> DataFrame:
    # A non-outer explode would make Spark parse every line again just to check for an empty array.
    exploded = df.select(
        "*", posexplode_outer(array_col).alias("pos", element_col)
    ).drop(array_col)
    return exploded.where(col("pos").isNotNull())
