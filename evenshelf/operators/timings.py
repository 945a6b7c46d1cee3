"""Worker and shelf statistics derived from the timings of past indexing runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    row_number,
    try_divide,
    when,
)

from evenshelf.functions.numbers import total
from evenshelf.operators.keyed import get_latest_records


def last_slots(timings: DataFrame, n_slots: int) -> DataFrame:
    """Return the worker slot of each shelf's latest attempt, as shelf_url and ``bin``."""
    valid_timings = timings.where(col("slot").between(0, n_slots - 1))
    latest = get_latest_records(
        valid_timings, ["shelf_url"], ["started_at", "timing_id"]
    )
    return latest.select("shelf_url", col("slot").alias("bin"))


def build_straggler_report(timings: DataFrame) -> DataFrame:
    """Summarize attempts, input size and busy time per worker and run, and flag the straggler.

    An attempt with a null or negative duration counts as failed and is excluded from the sums.
    """
    succeeded = col("millis") >= 0
    worker_stats = timings.groupBy("run_id", "layout", "slot").agg(
        count("*").alias("n_attempts"),
        (count("*") - count_if(succeeded)).alias("n_failed"),
        total(when(succeeded, col("n_books"))).alias("n_books"),
        total(when(succeeded, col("n_bytes"))).alias("n_bytes"),
        total(when(succeeded, col("millis"))).alias("busy_millis"),
    )
    run_window = Window.partitionBy("run_id", "layout")
    return worker_stats.withColumns(
        {
            "busy_to_mean": try_divide(
                "busy_millis", avg("busy_millis").over(run_window)
            ),
            "is_straggler": row_number().over(
                run_window.orderBy(desc("busy_millis"), "slot")
            )
            == 1,
        }
    )
