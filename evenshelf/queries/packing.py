"""Bin packing queries that batch queues of weighted items or balance them across workers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenshelf.operators import capacity, layout, packing, sketches
from evenshelf.operators.keyed import ValidationResult
from evenshelf.plans.placing import (
    QUEUE_KEY,
    QUEUED_ORDER,
    pack_queues,
    quarantine_rejects,
)
from evenshelf.queries.inputs import BATCH_BYTES, NUM_WORKERS
from evenshelf.scratch import new_scratch_path
from evenshelf.sources.tables import read_table

ITEMS_PER_LANE = 256
NUM_BALANCED_PARTITIONS = 256
_ITEM_COLUMNS = ["item_id", "queue_name", "weight"]


def pack_by_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each queue into bins, using its maximum item weight as the capacity."""
    return pack_queues(_read_items(spark, data_dir), new_scratch_path(spark, "packing"))


def pack_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each queue into fixed-capacity bins in arrival order."""
    output_dir = new_scratch_path(spark, "packing")
    return pack_queues(
        _read_items(spark, data_dir), output_dir, BATCH_BYTES, in_queued_order=True
    )


def pack_queues_in_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack in arrival order within 256-item lanes, so a large queue is processed in parallel."""
    items = quarantine_rejects(
        _read_validated_items(spark, data_dir), new_scratch_path(spark, "packing")
    )
    packed = packing.pack_in_lanes(
        items, QUEUE_KEY, QUEUED_ORDER, BATCH_BYTES, ITEMS_PER_LANE
    )
    return packed.select(*_ITEM_COLUMNS, "bin")


def pack_into_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance each queue across at most 16 workers."""
    return pack_queues(
        _read_items(spark, data_dir),
        new_scratch_path(spark, "packing"),
        max_bins=NUM_WORKERS,
    )


def bin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load and item IDs of each fixed-capacity bin, with its queue's bin count."""
    items = _read_validated_items(spark, data_dir).accepted.select(*_ITEM_COLUMNS)
    packed = packing.pack_heaviest_first(items, QUEUE_KEY, "item_id", BATCH_BYTES)
    return packing.summarize_bins(packed, QUEUE_KEY, "item_id").withColumnRenamed(
        "members", "item_ids"
    )


def tightest_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a near-minimal capacity at which each queue fits into 16 bins."""
    return capacity.find_min_capacity(
        _read_validated_items(spark, data_dir).accepted, "queue_name", NUM_WORKERS
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper weight quantiles per queue, to help choose a capacity."""
    return sketches.estimate_weight_quantiles(
        _read_validated_items(spark, data_dir).accepted, "queue_name"
    )


def balance_many_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance all valid items by weight across 256 partitions, regardless of queue."""
    validation = packing.validate_items(_read_items(spark, data_dir))
    items = quarantine_rejects(validation, new_scratch_path(spark, "packing"))
    balanced = layout.assign_bins_by_hash_range(
        items, "item_id", NUM_BALANCED_PARTITIONS
    )
    return balanced.select("item_id", "weight", col("bin").alias("partition_id"))


def _read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weighted_items")


def _read_validated_items(spark: SparkSession, data_dir: str) -> ValidationResult:
    return packing.validate_items(_read_items(spark, data_dir), QUEUE_KEY)
