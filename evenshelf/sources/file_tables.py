"""A table-backed mirror that loads files without shuffling their contents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, octet_length, when

from evenshelf import limits
from evenshelf.operators.skew import (
    bloom_filter_by_key,
    salted_join,
    estimate_table_bytes,
)
from evenshelf.scratch import materialize_measuring, new_scratch_path
from evenshelf.sources import buckets, mirrors
from evenshelf.sources.mirrors import LOADED, MISSING, UNREADABLE, Step, unchanged
from evenshelf.sources.shards import ShardMirror

_FILE_SCHEMA = "url string, raw_bytes binary"
_COPIES_PER_TASK = 256


@dataclass(frozen=True)
class TableMirror:
    """A table of files with a unique ``url`` and ``raw_bytes`` (null for unreadable files).

    ``n_buckets`` is set if the table is bucketed by ``url``.
    """

    files: DataFrame
    n_buckets: int | None = None

    loads_in_place = False

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TableMirror":
        """Open a Parquet table of files, preserving any bucketing."""
        if n_buckets := buckets.bucket_count(spark, folder, "url"):
            return cls(
                buckets.read_bucketed(spark, folder, _FILE_SCHEMA, "url", n_buckets),
                n_buckets,
            )
        return cls(spark.read.schema(_FILE_SCHEMA).parquet(folder))

    @classmethod
    def store(cls, files: DataFrame, folder: str, n_buckets: int) -> "TableMirror":
        """Write ``files`` bucketed by ``url``, shuffling once so that later joins do not have to."""
        repartitioned = files.repartition(n_buckets, "url")
        return cls(
            buckets.save_bucketed(repartitioned, folder, "url", n_buckets), n_buckets
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Look up the size of each row's file. Unreadable files are treated as missing."""
        size = octet_length("raw_bytes").cast("long").alias("n_bytes")
        return mirrors.probe_listing(df, self.files.select("url", size))

    def load(
        self, df: DataFrame, preprocess: Step = unchanged, postprocess: Step = unchanged
    ) -> DataFrame:
        """Join each row of ``df`` to its file and apply ``postprocess`` to the result.

        ``preprocess`` runs once per referenced file during the scan, and a salted join then spreads
        hot keys across tasks. Without ``preprocess``, the rows are moved to the files' partitions
        instead. ``df`` is scanned more than once.
        """
        if preprocess is unchanged:
            return postprocess(self._bring_to_files(df))
        contents = preprocess(bloom_filter_by_key(self._held(), df, "file_url"))
        return postprocess(
            _flag_missing_files(salted_join(df, contents, "file_url", _COPIES_PER_TASK))
        )

    def _bring_to_files(self, df: DataFrame) -> DataFrame:
        contents = self._held()
        columns = [*df.columns, *contents.drop("file_url").columns]
        if self.n_buckets:
            # Co-partition with the buckets and hash join, so files are neither shuffled nor sorted.
            copartitioned = df.repartition(self.n_buckets, "file_url").hint(
                "shuffle_hash"
            )
            return _flag_missing_files(
                copartitioned.join(contents, "file_url", "left")
            ).select(*columns)

        df, n_bytes = materialize_measuring(df, estimate_table_bytes(df))
        if n_bytes <= limits.max_broadcast_bytes(df.sparkSession):
            matched = contents.join(broadcast(df), "file_url")
            unmatched = df.join(matched.select("file_url"), "file_url", "left_anti")
            return _flag_missing_files(matched.unionByName(unmatched, True)).select(
                *columns
            )

        # Too large to broadcast and no bucketing to join on, so fetch files by shard location.
        referenced_files = bloom_filter_by_key(
            contents, df, "file_url"
        ).withColumnRenamed("file_url", "url")
        return ShardMirror.store(
            referenced_files, new_scratch_path(df.sparkSession, "listed")
        ).load(df)

    def _held(self) -> DataFrame:
        is_unreadable = col("raw_bytes").isNull()
        return self.files.select(
            col("url").alias("file_url"),
            "raw_bytes",
            when(is_unreadable, UNREADABLE).otherwise(LOADED).alias("outcome"),
            when(is_unreadable, mirrors.NOT_READ).alias("reason"),
        )


def _flag_missing_files(joined: DataFrame) -> DataFrame:
    is_missing = col("outcome").isNull()
    return joined.withColumns(
        {
            "outcome": when(is_missing, MISSING).otherwise(col("outcome")),
            "reason": when(is_missing, mirrors.ABSENT).otherwise(col("reason")),
        }
    )
