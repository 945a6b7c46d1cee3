"""Jobs that assign queued items to bins, shelves to workers and files to shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from evenshelf.functions.text import byte_length
from evenshelf.operators.keyed import ValidationResult, get_latest_records
from evenshelf.operators.packing import (
    pack_heaviest_first,
    pack_in_order,
    pack_approximately,
    validate_items,
)
from evenshelf.operators.rebalance import extend_assignment
from evenshelf.scratch import materialize_measuring
from evenshelf.sources.tables import save
from evenshelf.sources.versioned import TableSpec, VersionedTables

QUEUE_KEY = ["queue_name"]
QUEUED_ORDER = ["queued_at", "item_id"]
SHARD_BYTES = 128 << 20


class ShelfAssignment:
    """A persistent mapping from ``shelf_url`` to worker ``bin``. Shelves are never removed."""

    def __init__(self, spark: SparkSession, folder: str, n_workers: int) -> None:
        table_spec = TableSpec(
            "shelf_url string, bin int",
            lambda df: get_latest_records(df, ["shelf_url"], ["version"]),
        )
        self.tables = VersionedTables(spark, folder, {"assignment": table_spec})
        self._n_workers = n_workers

    def upsert(self, assignment: DataFrame) -> None:
        """Insert or update the bins of the given shelves."""
        self.tables.commit(self.tables.next_version(), assignment=assignment)

    def read(self) -> DataFrame:
        """Return the current bin of every assigned shelf."""
        return self.tables.read("assignment")

    def extend(self, weights: DataFrame) -> DataFrame:
        """Assign and save the new shelves in ``weights``. Returns all with bin and is_new."""
        extended = extend_assignment(weights, self.read(), "shelf_url", self._n_workers)
        assigned, n_new = materialize_measuring(extended, count_if("is_new"))
        if n_new:
            self.upsert(assigned.where("is_new"))
        return assigned


def quarantine_rejects(validation_result: ValidationResult, output: str) -> DataFrame:
    """Write the rejected rows to the table ``rejects``, and return the accepted ones."""
    save(validation_result.rejected, f"{output}/rejects")
    return validation_result.accepted


def pack_queues(
    items: DataFrame,
    output: str,
    capacity: int | None = None,
    max_bins: int | None = None,
    in_queued_order: bool = False,
) -> DataFrame:
    """Assign each item a ``bin`` within its queue, by descending weight unless ``in_queued_order``.

    Items that fail validation are written to ``rejects``.
    """
    validation_result = validate_items(items, QUEUE_KEY)
    columns = ["item_id", *QUEUE_KEY, "weight"]
    if in_queued_order:
        packed = pack_in_order(
            validation_result.accepted, QUEUE_KEY, QUEUED_ORDER, capacity, max_bins
        )
    else:
        projected = validation_result.accepted.select(*columns)
        packed = pack_heaviest_first(
            projected, QUEUE_KEY, "item_id", capacity, max_bins
        )
    quarantine_rejects(validation_result, output)
    return packed.select(*columns, "bin")


def write_shards(
    files: DataFrame, output: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Compact files (url, raw_bytes) into size-limited shards, and return the saved table.

    Bin packing uses only file sizes, so the contents are shuffled once. A file over the limit gets
    its own shard. Writes ``locations``, which maps url to ``shard``, and ``shards``, in which each
    shard's files are contiguous rows of one Parquet file.
    """
    sizes = files.select("url", byte_length("raw_bytes").alias("weight"))
    locations = pack_approximately(sizes, "url", shard_bytes).select(
        "url", col("bin").alias("shard")
    )
    sharded = files.join(save(locations, f"{output}/locations"), "url", "left")
    return save(
        sharded.repartition("shard").sortWithinPartitions("shard"), f"{output}/shards"
    )
