"""Change feed of shelf entry upserts and deletes, which may be late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from evenshelf.operators.keyed import (
    ValidationResult,
    get_latest_records,
    split_valid_rows,
)

# Sort columns that determine the latest change for an entry (last write wins).
CHANGE_ORDER = ["changed_at", "change_id"]


def is_put() -> Column:
    """Return whether a change is a put (upsert) of its entry."""
    return col("change_kind") == "put"


def validate_changes(changes: DataFrame) -> ValidationResult:
    """Reject changes that are neither a delete nor a put with a non-null shelf_url."""
    is_known_kind = coalesce(col("change_kind").isin("put", "delete"), lit(False))
    rejection_reason = when(~is_known_kind, "unknown kind").when(
        is_put() & col("shelf_url").isNull(), "put without a shelf"
    )
    return split_valid_rows(changes, rejection_reason)


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each entry."""
    return get_latest_records(changes, ["entry_id"], CHANGE_ORDER)


def get_unapplied_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each entry's latest change if it is newer than all those already ``applied`` to it."""
    version = struct(*CHANGE_ORDER)
    high_water_marks = applied.groupBy("entry_id").agg(F.max(version).alias("_applied"))
    is_newer = col("_applied").isNull() | (version > col("_applied"))
    return (
        winning_changes(changes)
        .join(high_water_marks, "entry_id", "left")
        .where(is_newer)
        .drop("_applied")
    )
