"""Concatenate each group's texts, with no limit on the length of the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    greatest,
    lit,
    octet_length,
    when,
)

from evenshelf.functions.checksum import crc32_contribution
from evenshelf.functions.numbers import floor_div
from evenshelf.functions.text import byte_length
from evenshelf.operators.keyed import in_order
from evenshelf.operators.skew import attach, prepare_lookup_table, with_offset
from evenshelf.scratch import materialize

PART_BYTES = 4 << 20


def combine_texts(
    documents: DataFrame,
    group_col: str,
    key_col: str,
    text_col: str,
    order: Sequence[str] = (),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Concatenate each group's non-null texts with single spaces, by ``order`` then ``key_col``.

    A large group's text does not fit in one value, so it is split into consecutive parts of about
    ``part_bytes``. Returns the group, ``byte_offset``, ``n_texts``, ``text``, and the part's
    ``n_bytes`` and ``crc``. Concatenating the parts in offset order with no separator gives the
    full text. A group without any text has one empty part.
    """
    order = [*order, key_col]
    length_with_separator = coalesce(octet_length(text_col).cast("long") + 1, lit(0))
    lengths = materialize(
        documents.select(group_col, *order, length_with_separator.alias("_length"))
    )
    non_null_lengths = lengths.where(col("_length") > 0)
    offsets = with_offset(
        non_null_lengths, [group_col], order, "_start", col("_length")
    )

    # The separator before a text belongs to the same part as that text.
    start = col("_start")
    prefixed_text = when(start > 0, concat(lit(" "), text_col)).otherwise(col(text_col))
    parts = (
        documents.join(prepare_lookup_table(offsets.select(key_col, "_start")), key_col)
        .groupBy(group_col, floor_div(start, part_bytes).alias("_part"))
        .agg(
            greatest(F.min(start) - 1, lit(0)).alias("byte_offset"),
            count("*").alias("n_texts"),
            concat_ws("", in_order(prefixed_text, [start])).alias("text"),
        )
        .drop("_part")
    )
    empty_groups = (
        lengths.groupBy(group_col)
        .agg(F.max("_length").alias("_most"))
        .where("_most = 0")
    )
    empty_parts = empty_groups.select(
        group_col,
        lit(0).alias("byte_offset"),
        lit(0).alias("n_texts"),
        lit("").alias("text"),
    )
    return parts.unionByName(empty_parts).withColumns(
        {"n_bytes": byte_length("text"), "crc": crc32(col("text").cast("binary"))}
    )


def merge_text_parts(parts: DataFrame, group_col: str) -> DataFrame:
    """Merge ``combine_texts`` parts into one ``text`` per group. Filter to needed groups first."""
    text = concat_ws("", in_order("text", ["byte_offset"]))
    return parts.groupBy(group_col).agg(text.alias("text"))


def summarize_combined_texts(parts: DataFrame, group_col: str) -> DataFrame:
    """Return each group's n_texts, n_bytes and CRC-32 ``checksum`` without reading the text."""
    lengths = parts.groupBy(group_col).agg(F.sum("n_bytes").alias("_whole"))
    bytes_after = col("_whole") - col("byte_offset") - col("n_bytes")
    crc_contributions = attach(parts, lengths, [group_col]).withColumn(
        "_share", crc32_contribution(col("crc"), bytes_after)
    )
    return crc_contributions.groupBy(group_col).agg(
        F.sum("n_texts").alias("n_texts"),
        F.sum("n_bytes").alias("n_bytes"),
        bit_xor("_share").alias("checksum"),
    )
