"""Deduplicate, validate and aggregate power meter readings, which are skewed by transformer.

Deliveries may contain duplicates and corrections. For each meter and reading time, the most
recently received row is kept.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    timestamp_micros,
    unix_micros,
    when,
)

from evenshelf.functions import clock
from evenshelf.operators.folding import GroupAggregator, aggregate_per_group
from evenshelf.operators.keyed import (
    ValidationResult,
    in_order,
    get_latest_by_timestamp,
    split_valid_rows,
)
from evenshelf.operators.layout import apply_per_group, compute_group_weights

READING_KEY = ["meter_id", "read_at"]
LATE_AFTER_MICROS = 2 * 3600 * 10**6

# Exponential moving average weights for the previous smoothed load and the current load.
CARRIED_SHARE, NEW_SHARE = 0.7, 0.3

_PEAK_FIELDS = "n_readings long, n_meters long, peak_wh long, peak_micros long, smoothed_peak double"
PEAK_SCHEMA = f"transformer_id long, {_PEAK_FIELDS}"


def reading_rejection_reason() -> Column:
    """Return the reason a reading is invalid, or null if it is valid."""
    return (
        when(col("transformer_id").isNull(), "no transformer")
        .when(col("wh").isNull(), "no value")
        .when(col("wh") < 0, "negative value")
    )


def deduplicate_readings(deliveries: DataFrame) -> DataFrame:
    """Keep the latest delivery of each reading, even if it is an invalid correction."""
    return get_latest_by_timestamp(deliveries, READING_KEY, "received_at")


def validate_readings(readings: DataFrame) -> ValidationResult:
    """Split readings into valid and rejected rows."""
    return split_valid_rows(readings, reading_rejection_reason())


def get_valid_readings(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries and return the valid readings."""
    return validate_readings(deduplicate_readings(deliveries)).accepted


def prepare_model_inputs(readings: DataFrame) -> DataFrame:
    """Convert readings to kilowatt-hours and flag late arrivals."""
    is_late = unix_micros("received_at") - unix_micros("read_at") > LATE_AFTER_MICROS
    kwh = col("wh") / 1000
    return readings.select(
        *READING_KEY,
        "transformer_id",
        kwh.alias("kwh"),
        "temp_c",
        is_late.alias("is_late"),
    )


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Collect readings per meter and UTC day into a time-ordered array, with count and sum."""
    return readings.groupBy(
        "meter_id", clock.utc_date("read_at").alias("read_date")
    ).agg(
        in_order("wh", ["read_at"]).alias("wh_values"),
        count("*").cast("int").alias("n_readings"),
        F.sum("wh").alias("total_wh"),
    )


def hourly_loads(readings: DataFrame) -> DataFrame:
    """Compute ``total_wh`` per transformer and UTC hour, omitting hours without readings."""
    hour = clock.hour_start("read_at").alias("hour_start")
    return readings.groupBy("transformer_id", hour).agg(F.sum("wh").alias("total_wh"))


def compute_control_totals(deliveries: DataFrame) -> DataFrame:
    """Return one row with the delivery count and summary statistics for the valid readings."""
    totals = get_valid_readings(deliveries).agg(
        count("*").alias("n_valid"),
        count_distinct("meter_id").alias("n_meters"),
        count_distinct("transformer_id").alias("n_transformers"),
        F.sum("wh").alias("total_wh"),
        F.max("wh").alias("max_wh"),
        F.min("read_at").alias("first_read"),
        F.max("read_at").alias("last_read"),
    )
    return totals.select(deliveries.agg(count("*")).scalar().alias("n_delivered"), "*")


def compute_peak_loads(deliveries: DataFrame) -> DataFrame:
    """Compute each transformer's peak and smoothed peak load from its valid readings.

    Partitions are balanced by row counts taken before deduplication, which need only a single scan
    of a few columns.
    """
    group_col = "transformer_id"
    readings = _select_load_columns(deliveries)
    weights = compute_group_weights(
        validate_readings(deliveries).accepted, group_col, [count("*")]
    )
    peaks = apply_per_group(
        readings, group_col, find_peaks, PEAK_SCHEMA, ["meter_id"], weights=weights
    )
    return _with_peak_timestamp(peaks)


def compute_peak_loads_two_phase(deliveries: DataFrame) -> DataFrame:
    """Return the same rows as ``compute_peak_loads``, splitting large transformers across tasks."""
    aggregator = GroupAggregator(
        _Usage.of, _Usage.followed_by, _Usage.peaks, _PEAK_FIELDS
    )
    peaks = aggregate_per_group(
        _select_load_columns(deliveries), "transformer_id", aggregator, ["meter_id"]
    )
    return _with_peak_timestamp(peaks)


def find_peaks(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """Summarize one transformer's readings, sorted by meter, storing one load per timestamp."""
    first_chunk = next(chunks)
    usage = reduce(_Usage.followed_by, map(_Usage.of, chunks), _Usage.of(first_chunk))
    return pd.DataFrame([(first_chunk["transformer_id"].iat[0], *usage.peaks())])


class _Usage(NamedTuple):
    """Partial aggregate of a transformer's consecutive meter-ordered readings, summed by time."""

    n_readings: int
    n_meters: int
    first_meter: int
    last_meter: int
    times: np.ndarray
    loads: np.ndarray

    @classmethod
    def of(cls, chunk: pd.DataFrame) -> "_Usage":
        meter_ids = chunk["meter_id"].to_numpy()
        n_meters = 1 + np.count_nonzero(meter_ids[1:] != meter_ids[:-1])
        times_and_loads = _sum_by_time(
            chunk["micros"].to_numpy(), chunk["wh"].to_numpy()
        )
        return cls(
            len(meter_ids), n_meters, meter_ids[0], meter_ids[-1], *times_and_loads
        )

    def followed_by(self, other: "_Usage") -> "_Usage":
        return type(self)(
            self.n_readings + other.n_readings,
            self.n_meters + other.n_meters - int(self.last_meter == other.first_meter),
            self.first_meter,
            other.last_meter,
            *_sum_by_time(
                np.append(self.times, other.times), np.append(self.loads, other.loads)
            ),
        )

    def peaks(self) -> tuple:
        loads = self.loads.tolist()
        peak_index = self.loads.argmax()
        smoothed = accumulate(
            loads, lambda ema, load: CARRIED_SHARE * ema + NEW_SHARE * load
        )
        return (
            self.n_readings,
            self.n_meters,
            loads[peak_index],
            self.times[peak_index],
            float(max(smoothed)),
        )


def _sum_by_time(
    micros: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    times, inverse_indices = np.unique(micros, return_inverse=True)
    loads = np.zeros_like(times)
    np.add.at(loads, inverse_indices, values)
    return times, loads


def _select_load_columns(deliveries: DataFrame) -> DataFrame:
    micros = unix_micros("read_at").alias("micros")
    return get_valid_readings(deliveries).select(
        "transformer_id", "meter_id", micros, "wh"
    )


def _with_peak_timestamp(peaks: DataFrame) -> DataFrame:
    with_timestamp = peaks.withColumn("peak_micros", timestamp_micros("peak_micros"))
    return with_timestamp.withColumnRenamed("peak_micros", "peak_at")
