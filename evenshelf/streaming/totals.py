"""Incremental aggregation over rows that may be updated, regrouped or deleted at any time.

Spark's streaming aggregations do not support retractions. Here the state store holds the latest row
per key, so an update retracts the previous row from its group's totals and adds the new row to its
own. Adjacent keys share a state bucket (``cell``), so Python is called per bucket, not per row.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

from evenshelf.functions.clock import hour_start, utc_date
from evenshelf.functions.text import byte_length
from evenshelf.operators.changes import is_put, validate_changes
from evenshelf.operators.readings import reading_rejection_reason
from evenshelf.scratch import materialize
from evenshelf.sources.tables import SCHEMAS, read_existing
from evenshelf.sources.versioned import TableSpec
from evenshelf.streaming.jobs import StreamJob

# A state bucket holds up to 2^8 entries, or one day of readings for up to 2^6 meters.
ENTRY_BITS, METER_BITS = 8, 6

_MIN_LONG = -(2**63)


@dataclass(frozen=True)
class IncrementalAggregationJob:
    """Maintain counts and sums per ``group`` over the latest row per ``key``, ranked by ``order``.

    Rows must have no nulls, and the key and order columns must be integers. Each row also has a
    state bucket (``cell``), an ``amount`` and ``n``, which is 1 for a live row or 0 for a
    tombstone. Rows flagged ``is_counted`` are already included in the totals.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    group: tuple[str, ...]

    def thinned(self, df: DataFrame) -> DataFrame:
        """Keep the latest row per key in each Arrow batch, so a hot key cannot overload a task."""

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                ordered = batch.sort_by(
                    [(name, "descending") for name in self.key + self.order]
                )
                keys = np.stack([ordered[name].to_numpy() for name in self.key])
                yield ordered.filter(
                    np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
                )

        return df.mapInArrow(deduplicate_batches, df.schema.toNullable())

    def differences(self, df: DataFrame) -> DataFrame:
        """Return a stream of signed deltas to each group's ``n`` and ``amount``."""
        row_schema = df.select(*self._held).schema
        state_schema = StructType(
            [StructField(field.name, ArrayType(field.dataType)) for field in row_schema]
        )
        output_schema = df.select(*self.group, "n", "amount").schema.toNullable()
        return df.groupBy("cell").applyInPandasWithState(
            self._update,
            output_schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )

    @property
    def _held(self) -> tuple[str, ...]:
        return *self.key, *self.order, *self.group, "n", "amount"

    def _update(
        self, _bucket_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        key_end = len(self.key)
        order_end = len(self.key) + len(self.order)
        latest_by_key = (
            {row[:key_end]: row for row in zip(*state.get)} if state.exists else {}
        )
        deltas = defaultdict(lambda: [0, 0])

        def accumulate_delta(row: tuple, sign: int) -> None:
            delta = deltas[row[order_end:-2]]
            delta[0] += sign * row[-2]
            delta[1] += sign * row[-2] * row[-1]

        for batch in batches:
            incoming_rows = zip(*(batch[name].tolist() for name in self._held))
            for row, is_counted in zip(incoming_rows, batch["is_counted"].tolist()):
                if is_counted:
                    accumulate_delta(row, -1)
                existing_row = latest_by_key.get(row[:key_end])
                if existing_row is None or existing_row < row:
                    latest_by_key[row[:key_end]] = row
                    accumulate_delta(row, 1)
                    if existing_row:
                        accumulate_delta(existing_row, -1)
        state.update(tuple(map(list, zip(*latest_by_key.values()))))
        if delta_rows := [
            (*group, *delta) for group, delta in deltas.items() if any(delta)
        ]:
            yield pd.DataFrame(delta_rows, columns=[*self.group, "n", "amount"])


def _sum_deltas(differences: DataFrame) -> DataFrame:
    group_cols = differences.drop("n", "amount", "version").columns
    return differences.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount")
    )


def _compute_totals(differences: DataFrame) -> DataFrame:
    """Sum the deltas per group and drop groups with no remaining rows."""
    return _sum_deltas(differences).where(col("n") > 0)


class ShelfSizesJob(StreamJob):
    """Maintain n_books and n_bytes per shelf from the text change feed."""

    _TALLY = IncrementalAggregationJob(
        ("entry_id",), ("changed_micros", "change_id"), ("shelf_url",)
    )
    TABLES = {
        "start": TableSpec("entry_id long, shelf_url string, amount long"),
        "totals": TableSpec("shelf_url string, n long, amount long", _compute_totals),
    }

    def start_from(self, texts_df: DataFrame) -> None:
        """Commit the initial snapshot of entries, unless a version is already committed."""
        if not self.tables.next_version():
            sizes_df = texts_df.select(
                "entry_id", "shelf_url", byte_length("body").alias("amount")
            )
            entries_df = materialize(sizes_df)
            totals_df = _compute_totals(
                entries_df.drop("entry_id").withColumn("n", lit(1))
            )
            self.tables.commit(0, start=entries_df, totals=totals_df)

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self.start_from(read_existing(self.spark, SCHEMAS["shelf_texts"], []))
        reader = self.spark.readStream.schema(self.TABLES["start"].schema)
        initial_df = reader.parquet(f"{self.tables.versions()[0]}/start")
        initial_df = initial_df.withColumns(
            dict.fromkeys(self._TALLY.order, lit(_MIN_LONG))
        )

        valid_df, rejected_df = validate_changes(stream)
        changes_df = valid_df.select(
            "entry_id",
            unix_micros("changed_at").alias("changed_micros"),
            "change_id",
            coalesce("shelf_url", lit("")).alias("shelf_url"),
            byte_length("body").alias("amount"),
            *_build_count_columns(is_put()),
        )
        entries_df = initial_df.select(
            "*", *_build_count_columns(lit(True), is_counted=True)
        )
        entries_df = entries_df.unionByName(self._TALLY.thinned(changes_df))
        bucketed_df = entries_df.withColumn("cell", shiftright("entry_id", ENTRY_BITS))
        deltas_df = self._TALLY.differences(bucketed_df)
        totals_sink = self._commit_each_batch(
            deltas_df, lambda df: {"totals": _sum_deltas(df)}
        )
        return {
            "totals": totals_sink,
            "quarantine": self._append(rejected_df, "quarantine"),
        }

    def result(self) -> DataFrame:
        return self.tables.read("totals").toDF("shelf_url", "n_books", "n_bytes")

    def quarantine(self) -> DataFrame:
        """Return the changes that failed validation."""
        return self._appended("quarantine", f"{SCHEMAS['text_changes']}, reason string")


class TransformerLoadsJob(StreamJob):
    """Maintain hourly n_readings and total_wh per transformer from a stream of meter readings."""

    _TALLY = IncrementalAggregationJob(
        ("meter_id", "read_micros"), ("received_micros",), ("transformer_id", "hour")
    )
    TABLES = {
        "totals": TableSpec(
            "transformer_id long, hour long, n long, amount long", _compute_totals
        )
    }

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        readings_df = stream.select(
            xxhash64(shiftright("meter_id", METER_BITS), utc_date("read_at")).alias(
                "cell"
            ),
            "meter_id",
            unix_micros("read_at").alias("read_micros"),
            unix_micros("received_at").alias("received_micros"),
            coalesce("transformer_id", lit(0)).alias("transformer_id"),
            unix_seconds(hour_start("read_at")).alias("hour"),
            coalesce("wh", lit(0)).alias("amount"),
            *_build_count_columns(reading_rejection_reason().isNull()),
        )
        deltas_df = self._TALLY.differences(self._TALLY.thinned(readings_df))
        totals_sink = self._commit_each_batch(
            deltas_df, lambda df: {"totals": _sum_deltas(df)}
        )
        return {"totals": totals_sink}

    def result(self) -> DataFrame:
        totals_df = self.tables.read("totals").withColumn(
            "hour", timestamp_seconds("hour")
        )
        return totals_df.toDF("transformer_id", "hour_start", "n_readings", "total_wh")


def _build_count_columns(
    should_count: Column, is_counted: bool = False
) -> list[Column]:
    return [should_count.cast("long").alias("n"), lit(is_counted).alias("is_counted")]
