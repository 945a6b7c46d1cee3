"""Streaming bin packing of work items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from evenshelf.operators.keyed import get_latest_by_timestamp
from evenshelf.operators.packing import (
    get_final_bin_loads,
    pack_in_order,
    validate_items,
)
from evenshelf.scratch import materialize
from evenshelf.sources.tables import SCHEMAS
from evenshelf.sources.versioned import TableSpec
from evenshelf.streaming.jobs import StreamJob

_QUEUE_KEY = ["queue_name"]


class QueuePackingJob(StreamJob):
    """Compute the bin and load_after of weighted items that arrive in ascending item_id order.

    Each micro-batch is packed like a static table, starting from its queues' stored bin loads, so a
    burst on one queue is sorted by Spark rather than held in memory. The updated loads are
    committed atomically with the assignments and the rejected items.
    """

    TABLES = {
        "assignments": TableSpec(
            "item_id long, queue_name string, bin int, load_after long"
        ),
        "loads": TableSpec(
            "queue_name string, bin int, load long",
            lambda df: get_latest_by_timestamp(df, [*_QUEUE_KEY, "bin"], "version"),
        ),
        "rejects": TableSpec(f"{SCHEMAS['weighted_items']}, reason string"),
    }

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        capacity: int,
        max_bins: int | None = None,
    ) -> None:
        super().__init__(spark, base_dir)
        self._capacity = capacity
        self._max_bins = max_bins

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"assignments": self._commit_each_batch(stream, self._place)}

    def result(self) -> DataFrame:
        return self.tables.read("assignments")

    def _place(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        valid_df, rejected_df = validate_items(batch_df, _QUEUE_KEY)
        queues_df = valid_df.select(*_QUEUE_KEY).distinct()
        loads_df = self.tables.read("loads").join(queues_df, _QUEUE_KEY, "left_semi")
        items_df = valid_df.select("item_id", *_QUEUE_KEY, "weight")
        assignments_df = materialize(
            pack_in_order(
                items_df,
                _QUEUE_KEY,
                ["item_id"],
                self._capacity,
                self._max_bins,
                loads_df,
            )
        )
        return {
            "assignments": assignments_df,
            "loads": get_final_bin_loads(assignments_df, _QUEUE_KEY),
            "rejects": rejected_df,
        }
