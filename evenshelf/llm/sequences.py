"""Pack documents into fixed-length training sequences with minimal truncation.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). One packing plan is built for the whole corpus from its length histogram. Each
piece is then ranked among pieces of the same length, and its rank determines its slot in the plan.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from evenshelf import limits
from evenshelf.functions.numbers import floor_div
from evenshelf.llm.columns import iter_chunk_slices, whole_text
from evenshelf.llm.encoders import JsonEncoder
from evenshelf.llm.ragged import Ragged, lengths_to_offsets
from evenshelf.llm.segments import SegmentCache, token_ids
from evenshelf.llm.sequence_plan import PackingPattern, plan_sequences
from evenshelf.llm.vocabularies import read_tokenizer_file
from evenshelf.operators.skew import get_parallelism, prepare_lookup_table
from evenshelf.scratch import store_table

DEFAULT_SEQUENCE_LENGTH = 2048

_BUCKETS_PER_TASK = 4
_CHUNK_BYTES = 6 << 20


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text with a ``tokenizers`` file, append ``eos_id``, and split to fit ``capacity``.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, its
    ``length``, and its ``token_ids`` as little-endian 32-bit integers. Every piece after a
    document's first has exactly ``capacity`` tokens.

    A null or empty text yields one piece containing only the EOS token. Duplicate rows and null
    keys get no special handling, empty input returns no rows, and other columns are dropped.
    """
    tokenizer_definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(tokenizer_path)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = JsonEncoder(tokenizer_definition.value)
        cache = SegmentCache(encoder.encode)
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                ids = token_ids(encoder.split(batch["text"][chunk_slice]), cache)
                yield _pieces(batch["doc_id"][chunk_slice], ids, eos_id, capacity)

    texts = docs.select(col(key).alias("doc_id"), whole_text(text).alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, token_ids binary"
    return texts.mapInArrow(tokenize_partition, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in it, without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Pieces
    of equal length are ordered by the hash of ``doc_id`` and ``piece``, and duplicate rows each get
    their own position. Other columns pass through; existing ``sequence_id`` and ``offset`` columns
    are replaced.
    """
    spark = pieces.sparkSession
    materialized = store_table(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    slots = _build_slot_table(spark, plan_sequences(histogram, capacity))

    ranked = _rank_within_length(materialized, histogram)
    rank_in_slot = col("rank") - col("first_rank")
    assigned = ranked.join(prepare_lookup_table(slots), "length").where(
        (rank_in_slot >= 0) & (rank_in_slot < col("copies") * col("n_sequences"))
    )
    return assigned.select(
        "row.*",
        (col("first_sequence") + floor_div(rank_in_slot, col("copies"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + rank_in_slot % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    concatenated_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        concatenated_ids.alias("token_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _pieces(
    doc_ids: pa.Array, ids: Ragged, eos_id: int, capacity: int
) -> pa.RecordBatch:
    n_tokens = ids.lengths + 1
    n_pieces = -(-n_tokens // capacity)
    doc_index = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_index = np.arange(len(doc_index)) - lengths_to_offsets(n_pieces)[doc_index]
    end = n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    start = np.maximum(end - capacity, 0)
    piece_tokens = Ragged(
        np.insert(ids.values, ids.bounds[1:], eos_id), lengths_to_offsets(end - start)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "token_ids": piece_tokens.to_binary().cast(pa.binary()),
        }
    )


def _build_slot_table(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup table with one row per pattern run, mapping a rank range to sequence positions."""
    slots, next_rank, first_sequence = [], {}, 0
    for runs, n_sequences in patterns:
        offset = 0
        for length, copies in runs:
            first_rank = next_rank.get(length, 0)
            slots.append(
                (length, first_rank, copies, n_sequences, first_sequence, offset)
            )
            next_rank[length] = first_rank + copies * n_sequences
            offset += copies * length
        first_sequence += n_sequences
    column_names = (
        "length",
        "first_rank",
        "copies",
        "n_sequences",
        "first_sequence",
        "first_offset",
    )
    return _create_long_df(spark, slots, column_names)


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each ``row`` with its ``length`` and ``rank``, bucketing common lengths to avoid skew."""
    spark = pieces.sparkSession
    target_rows = sum(histogram.values()) // (
        _BUCKETS_PER_TASK * get_parallelism(pieces)
    )
    rows_per_bucket = max(1, min(target_rows, limits.max_group_rows(spark)))
    bucket_counts = [
        (length, -(-n_pieces // rows_per_bucket))
        for length, n_pieces in histogram.items()
    ]
    buckets_by_length = broadcast(
        _create_long_df(spark, bucket_counts, ("length", "n_cells"))
    )

    rows = pieces.select(
        struct("*").alias("row"), "length", xxhash64("doc_id", "piece").alias("draw")
    )
    rows = rows.join(buckets_by_length, "length").withColumn(
        "cell", pmod("draw", "n_cells")
    )
    bucket_sizes = rows.groupBy("length", "cell").count()
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("cell"))
    bucket_offsets = bucket_sizes.select(
        "length", "cell", (running_total - col("count")).alias("cell_start")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "cell").orderBy("draw")
    )
    return rows.join(prepare_lookup_table(bucket_offsets), ["length", "cell"]).select(
        "row", "length", (col("cell_start") + rank_in_bucket - 1).alias("rank")
    )


def _create_long_df(
    spark: SparkSession, rows: list[tuple], column_names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
