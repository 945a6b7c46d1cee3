"""Timestamp and UTC calendar expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    java_method,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3600


def _hours_since_epoch(timestamp: Column | str) -> Column:
    return floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(_hours_since_epoch(timestamp) * _SECONDS_PER_HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(_hours_since_epoch(timestamp), lit(24)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(floor(_hours_since_epoch(timestamp) / 24).cast("int"))


def wall_clock_millis() -> Column:
    """Return the executor's time per row, unlike ``current_timestamp``, which is fixed per query."""
    return java_method(lit("java.lang.System"), lit("currentTimeMillis")).cast("long")
