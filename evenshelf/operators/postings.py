"""Build an inverted index, with each term's posting list stored in small blocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_list,
    inline,
    size,
    sort_array,
    struct,
)

from evenshelf.functions.numbers import floor_div
from evenshelf.operators.skew import with_offset
from evenshelf.scratch import materialize

BLOCK_SIZE = 128


def build_posting_blocks(
    index: DataFrame, block_size: int = BLOCK_SIZE, scope: Sequence[str] = ()
) -> DataFrame:
    """Split each term's postings within a ``scope`` into numbered blocks, by ascending entry_id.

    Each block stores its ID range and maximum weight alongside its ``entry_ids`` and ``weights``.
    The postings of a high-frequency term are numbered in parallel across many tasks.
    """
    postings = materialize(index.select("term", *scope, "entry_id", "weight"))
    numbered = with_offset(postings, ["term", *scope], ["entry_id"], "place")
    block_id = floor_div(col("place"), block_size).cast("int").alias("block")
    sorted_postings = sort_array(collect_list(struct("entry_id", "weight"))).alias(
        "members"
    )
    entry_ids = col("members.entry_id")
    weights = col("members.weight")
    return (
        numbered.groupBy("term", *scope, block_id)
        .agg(sorted_postings)
        .select(
            "term",
            *scope,
            "block",
            size("members").alias("n_postings"),
            array_min(entry_ids).alias("first_entry"),
            array_max(entry_ids).alias("last_entry"),
            array_max(weights).alias("max_weight"),
            entry_ids.alias("entry_ids"),
            weights.alias("weights"),
        )
    )


def unpack_blocks(blocks: DataFrame, keep_cols: Sequence[str] = ("term",)) -> DataFrame:
    """Explode blocks into one row per posting, with ``keep_cols``, entry_id and weight."""
    postings = inline(arrays_zip("entry_ids", "weights")).alias("entry_id", "weight")
    return blocks.select(*keep_cols, postings)
