"""Hourly load forecasting from each transformer's daily load profile."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    transform,
    try_element_at,
)

from evenshelf.functions.clock import hour_of_day


def fit_load_profiles(loads: DataFrame) -> DataFrame:
    """Fit a ``profile`` of 24 expected hourly loads for each transformer.

    Each hour's value is the average of the mean and median of its historical loads, which halves
    the effect of a spike while still fitting a short history. Hours with no data fall back to the
    transformer's overall mean.
    """
    hourly_stats = loads.groupBy(
        "transformer_id", hour_of_day("hour_start").alias("hour")
    ).agg(
        ((avg("total_wh") + median("total_wh")) / 2).alias("expected"),
        F.sum("total_wh").alias("summed"),
        count("*").alias("n_loads"),
    )
    transformer_stats = hourly_stats.groupBy("transformer_id").agg(
        map_from_entries(collect_list(struct("hour", "expected"))).alias("by_hour"),
        (F.sum("summed") / F.sum("n_loads")).alias("overall"),
        F.sum("n_loads").alias("n_loads"),
    )
    profile = transform(
        sequence(lit(0), lit(23)),
        lambda hour: coalesce(try_element_at("by_hour", hour), col("overall")),
    )
    return transformer_stats.select(
        "transformer_id", "n_loads", profile.alias("profile")
    )


def forecast(profiles: DataFrame, start: datetime, n_hours: int) -> DataFrame:
    """Return ``forecast_wh`` per transformer and ``hour_start`` for ``n_hours`` from ``start``."""
    one_hour = timedelta(hours=1)
    hour_starts = sequence(
        lit(start), lit(start + (n_hours - 1) * one_hour), lit(one_hour)
    )
    forecast_wh = col("profile")[hour_of_day("hour_start")].alias("forecast_wh")
    horizon = profiles.withColumn("hour_start", explode(hour_starts))
    return horizon.select("transformer_id", "hour_start", forecast_wh)
