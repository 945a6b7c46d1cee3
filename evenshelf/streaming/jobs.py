"""Base class for streaming jobs: startup, checkpoint recovery and exactly-once batch writes.

No job sets a watermark, because all of these feeds must accept arbitrarily late data.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from evenshelf.sources.tables import read_existing
from evenshelf.sources.versioned import TableSpec, VersionedTables


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoints in ``base_dir``.

    When restarted on the same directory, it resumes without losing or duplicating data.
    """

    TABLES: ClassVar[Mapping[str, TableSpec]] = {}

    def __init__(
        self, spark: SparkSession, base_dir: str, **extra_tables: TableSpec
    ) -> None:
        self.spark = spark
        self.folder = base_dir
        self.tables = VersionedTables(
            spark, f"{base_dir}/tables", {**self.TABLES, **extra_tables}
        )

    @abstractmethod
    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, with no checkpoint or trigger set."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the streaming queries with a trigger such as ``processingTime="1 minute"``."""
        return [
            sink.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )
            for name, sink in self.sinks(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _append(self, df: DataFrame, name: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def _appended(self, name: str, schema: str) -> DataFrame:
        return read_existing(self.spark, schema, [f"{self.folder}/{name}"])

    def _commit_each_batch(
        self, df: DataFrame, build_updates: Callable[[DataFrame], dict[str, DataFrame]]
    ) -> DataStreamWriter:
        """Commit each batch's ``build_updates`` output. Version 0 is reserved for initial state."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            version = batch_id + 1
            if self.tables.is_committed(version):
                # The job stopped between the table commit and Spark's checkpoint commit. Replay
                # the batch into a no-op sink to sync any aggregation state with the tables.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.tables.commit(version, **build_updates(batch_df))

        return df.writeStream.outputMode("update").foreachBatch(commit_batch)
