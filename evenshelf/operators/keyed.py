"""General operations on keyed rows: filtering by key, ranking, lookups and map aggregation."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from evenshelf.functions.numbers import ceil_div
from evenshelf.operators.skew import TieredLookup, prepare_lookup_table
from evenshelf.scratch import materialize

# Part of the storage format: the approximate maximum number of map entries per row.
MAP_PART_ENTRIES = 1 << 20

_SMALL_MAP_ENTRIES = 1024


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def split_valid_rows(df: DataFrame, reason: Column) -> ValidationResult:
    """Split rows into accepted and rejected by ``reason``, which is null for valid rows."""
    rejected = df.withColumn("reason", reason).where(col("reason").isNotNull())
    return ValidationResult(df.where(reason.isNull()), rejected)


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark also limits each group
    before the shuffle, so a hot group sends at most ``k`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per key: the greatest by the ``order`` columns. Nulls sort lowest."""
    return top_k(df, keys, [desc(name) for name in order], 1, "_recency").drop(
        "_recency"
    )


def get_latest_by_timestamp(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Like ``get_latest_records``, but assumes rows with the same key and timestamp are duplicates.

    This lets each column be selected independently, by a hash aggregate that needs no sort.
    """
    latest_values = [
        max_by(name, timestamp_col).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def in_order(value: Column | str, order: Sequence[Column | str]) -> Column:
    """Collect a bounded group's non-null values into an array sorted by ascending ``order``."""
    value = col(value) if isinstance(value, str) else value
    sortable_value = when(
        value.isNotNull(), struct(struct(*order), value.alias("value"))
    )
    return sort_array(collect_list(sortable_value))["value"]


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, whose columns form the join key. Null keys never match."""
    return df.join(
        prepare_lookup_table(keys_df.dropna().distinct()), keys_df.columns, "left_semi"
    )


def lookup_or_default(
    keys_df: DataFrame,
    lookup_df: DataFrame,
    value_col: str,
    order: Sequence[str],
    default: Any,
) -> DataFrame:
    """Return the first value in ``lookup_df`` for each distinct key in ``keys_df``, or the default.

    The ``found`` column indicates whether the key matched; a matched null value stays null.
    """
    keys = keys_df.columns
    first_values = lookup_df.groupBy(*keys).agg(
        min_by(struct(value_col), struct(*order)).alias("_first")
    )
    is_found = col("_first").isNotNull()
    return (
        keys_df.distinct()
        .join(first_values, keys, "left")
        .select(
            *keys,
            when(is_found, col("_first")[value_col])
            .otherwise(lit(default))
            .alias(value_col),
            is_found.alias("found"),
        )
    )


def to_maps(
    df: DataFrame,
    scope_cols: Sequence[str],
    key_col: str,
    value_col: str,
    order: Sequence[str],
    part_entries: int = MAP_PART_ENTRIES,
) -> DataFrame:
    """Build one key-value map per scope, keeping the last value by ``order`` for duplicate keys.

    Returns the scope, ``map_size``, ``part`` and ``entries``. A map larger than ``part_entries`` is
    hash-partitioned by key into several parts; any other is whole in part 0. Null keys are dropped.
    """
    non_null_df = df.where(col(key_col).isNotNull())
    pairs = materialize(
        get_latest_records(non_null_df, [*scope_cols, key_col], order).select(
            *scope_cols, key_col, value_col
        )
    )
    map_sizes = pairs.groupBy(*scope_cols).agg(count("*").alias("map_size"))
    n_parts = ceil_div(col("map_size"), part_entries)
    entries = col("entries")
    # A map expression clears its whole hash table for every row, so one huge map would slow down
    # all small ones after it. Using two different expressions gives each its own hash table.
    map_expr = when(
        size(entries) <= _SMALL_MAP_ENTRIES, map_from_entries(entries)
    ).otherwise(map_from_arrays(entries[key_col], entries[value_col]))
    return (
        TieredLookup.of(map_sizes, scope_cols, "map_size")
        .attach(pairs)
        .groupBy(
            *scope_cols, "map_size", pmod(xxhash64(key_col), n_parts).alias("part")
        )
        .agg(sort_array(collect_list(struct(key_col, value_col))).alias("entries"))
        .withColumn("entries", map_expr)
    )


def merge_map_parts(parts: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Merge ``to_maps`` parts into one map per scope. Filter to the needed scopes first."""
    pairs = sort_array(flatten(collect_list(map_entries("entries"))))
    return parts.groupBy(*scope_cols).agg(map_from_entries(pairs).alias("entries"))
