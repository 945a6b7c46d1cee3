"""A counting Bloom filter that rules out most unique keys as duplicates.

The filter is a table of counters in blocks of 64. A key's hash selects one block, and one counter
in each of that block's four lanes. Each task counts its own keys and the shuffle sums the partial
counts, so no task holds the whole filter. A key with any counter equal to 1 is definitely unique.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
)

from evenshelf import limits
from evenshelf.llm.columns import unique_column_name
from evenshelf.scratch import materialize

# At this load factor, the false positive rate is about 1 in 200 unique keys.
KEYS_PER_BLOCK = 4

_N_LANES, _LANE_BITS = 4, 4
_COUNTERS_PER_LANE = 1 << _LANE_BITS
_BROADCAST_ROW_BYTES = 16


@dataclass(frozen=True)
class RepeatSketch:
    """The merged filter's counters that reached 2, stored as a ``repeats`` bitmask per ``block``.

    Blocks are merged into at most ``n_slots`` rows to fit the broadcast limit. Merging can add false
    positives but never false negatives, so a duplicate key is always flagged.
    """

    blocks: DataFrame
    n_blocks: int
    n_slots: int

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column, n_rows: int) -> "RepeatSketch":
        """Build a filter sized for ``n_rows`` from a 64-bit hash of each row's key."""
        n_blocks = n_rows // KEYS_PER_BLOCK + 1
        n_slots = max(
            limits.max_broadcast_bytes(df.sparkSession) // _BROADCAST_ROW_BYTES, 1
        )
        increments = df.select(
            _block_index(key_hash, n_blocks).alias("block"),
            explode(array(*_counter_indices(key_hash))).alias("counter"),
        )
        repeated = (
            increments.groupBy("block", "counter").count().where(col("count") > 1)
        )
        blocks = repeated.groupBy("block").agg(
            bit_or(_bit_mask(col("counter"))).alias("repeats")
        )

        # A block can contain a duplicate key only if every lane has a counter above 1.
        lanes = (
            shiftright("repeats", lane * _COUNTERS_PER_LANE) for lane in range(_N_LANES)
        )
        may_have_duplicates = reduce(
            and_, (lane.bitwiseAND(2**_COUNTERS_PER_LANE - 1) != 0 for lane in lanes)
        )
        slots = blocks.where(may_have_duplicates).groupBy(
            (col("block") % n_slots).alias("block")
        )
        return cls(
            materialize(slots.agg(bit_or("repeats").alias("repeats"))),
            n_blocks,
            n_slots,
        )

    def mark(self, df: DataFrame, key_hash: Column, output_col: str) -> DataFrame:
        """Add a boolean column flagging possible duplicate keys, without shuffling ``df``."""
        block_col = unique_column_name(df, "block")
        repeats_col = unique_column_name(df, "repeats")
        join_condition = _block_index(key_hash, self.n_blocks) % self.n_slots == col(
            block_col
        )
        key_mask = reduce(
            lambda a, b: a.bitwiseOR(b), map(_bit_mask, _counter_indices(key_hash))
        )
        joined = df.join(
            broadcast(self.blocks.toDF(block_col, repeats_col)), join_condition, "left"
        )
        may_be_duplicate = col(repeats_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
        return joined.withColumn(output_col, may_be_duplicate).drop(
            block_col, repeats_col
        )


def _block_index(key_hash: Column, n_blocks: int) -> Column:
    return shiftrightunsigned(key_hash, _N_LANES * _LANE_BITS) % n_blocks


def _counter_indices(key_hash: Column) -> list[Column]:
    def index_for_lane(lane: int) -> Column:
        offset = shiftright(key_hash, lane * _LANE_BITS).bitwiseAND(
            _COUNTERS_PER_LANE - 1
        )
        return (lane * _COUNTERS_PER_LANE + offset).cast("int")

    return [index_for_lane(lane) for lane in range(_N_LANES)]


def _bit_mask(counter: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), counter)
