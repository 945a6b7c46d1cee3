"""Approximate statistics for job sizing, computed from mergeable, bounded-size sketches."""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode_outer,
    spark_partition_id,
)

from evenshelf.functions.numbers import total
from evenshelf.functions.text import STOP_WORDS, extract_terms
from evenshelf.scratch import materialize_measuring

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch tracking k items over n values has a count error below 3.5 * n / k.
_SKETCH_ERROR_FACTOR = 3.5
_MAX_TRACKED_ITEMS = 1_000_000
_MERGE_GROUPS = 256
_TYPICAL_DISTINCT_TERMS = 250


def estimate_vocabulary_sizes(
    documents: DataFrame,
    group: str,
    text_col: str,
    stop_words: Collection[str] = STOP_WORDS,
    log_registers: int = 13,
) -> DataFrame:
    """Return each group's exact ``n_terms`` and a HyperLogLog estimate of its ``vocabulary`` size.

    The standard error is ``1.04 / sqrt(2 ** log_registers)``, about 1% by default.
    """
    terms = explode_outer(extract_terms(col(text_col), stop_words)).alias("term")
    approx_distinct = hll_sketch_estimate(hll_sketch_agg("term", log_registers))
    return (
        documents.select(group, terms)
        .groupBy(group)
        .agg(count("term").alias("n_terms"), approx_distinct.alias("vocabulary"))
    )


def estimate_weight_quantiles(
    items: DataFrame,
    scope: str,
    quantiles: Mapping[str, float] = QUANTILES,
    sketch_size: int = 2048,
) -> DataFrame:
    """Return n_items, max_weight and approximate weight quantiles for each scope.

    Each quantile is an integer weight that occurs in the scope. They come from a KLL sketch, which
    is exact up to ``sketch_size`` items. Beyond that, the default size has a rank error of at most
    about 0.15%.
    """
    summaries = items.groupBy(scope).agg(
        count("*").alias("n_items"),
        F.max("weight").alias("max_weight"),
        kll_sketch_agg_bigint("weight", sketch_size).alias("sketch"),
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(probability))
        for name, probability in quantiles.items()
    }
    return summaries.withColumns(estimates).drop("sketch")


def find_hot_keys(
    df: DataFrame, key: str, min_share: float, max_error: float
) -> DataFrame:
    """Return keys in at least ``min_share`` of the rows with a non-null key, with ``est_rows``."""
    non_null = df.where(col(key).isNotNull())
    return find_frequent_values(non_null, array(key), min_share, max_error).toDF(
        key, "est_rows"
    )


def find_common_terms(
    documents: DataFrame,
    text_col: str,
    stop_words: Collection[str],
    min_share: float,
    max_error: float,
) -> DataFrame:
    """Return terms that occur in at least ``min_share`` of the documents, with ``est_df``."""
    terms = array_distinct(extract_terms(col(text_col), stop_words))
    common_terms = find_frequent_values(
        documents, terms, min_share, max_error, _TYPICAL_DISTINCT_TERMS
    )
    return common_terms.toDF("term", "est_df")


def find_frequent_values(
    df: DataFrame,
    values: Column,
    min_share: float,
    max_error: float,
    values_per_row: float = 1,
) -> DataFrame:
    """Return each ``value`` in at least ``min_share`` of the rows, with a row count ``estimate``.

    ``values`` is an array of a row's distinct values. Estimates are within ``max_error`` times the
    row count, so values up to ``2 * max_error`` below ``min_share`` may also be returned.

    Only sketches are shuffled. They are sized for the expected ``values_per_row``, and the pass is
    retried with larger sketches if the actual average is higher. Falls back to exact counts when
    the required sketch size exceeds the maximum.
    """
    exploded = df.select(posexplode_outer(values).alias("place", "value"))
    sketch_size = math.ceil(_SKETCH_ERROR_FACTOR * values_per_row / max_error)
    if sketch_size > _MAX_TRACKED_ITEMS:
        n_rows = df.count()
        counts = exploded.dropna().groupBy("value").agg(count("*").alias("estimate"))
    else:
        summary, n_rows, n_values = materialize_measuring(
            _build_merged_sketch(exploded, sketch_size),
            total("n_rows"),
            total("n_values"),
        )
        if n_values > n_rows * values_per_row:
            return find_frequent_values(
                df, values, min_share, max_error, math.ceil(n_values / n_rows)
            )
        counts = summary.select(inline("top").alias("value", "estimate"))
    return counts.where(col("estimate") >= (min_share - max_error) * n_rows).dropna()


def _build_merged_sketch(exploded: DataFrame, sketch_size: int) -> DataFrame:
    """Build per-partition sketches and merge them in two stages, so no task merges them all."""
    max_items = lit(sketch_size)
    partial_sketches = exploded.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count_if(coalesce("place", lit(0)) == 0).alias("n_rows"),
        count("value").alias("n_values"),
        call_function("approx_top_k_accumulate", col("value"), max_items).alias(
            "sketch"
        ),
    )
    merged = call_function("approx_top_k_combine", col("sketch"), max_items)
    # Group by a constant so that empty input, which has no sketch to combine, produces no row.
    return partial_sketches.groupBy(lit(True)).agg(
        total("n_rows").alias("n_rows"),
        total("n_values").alias("n_values"),
        call_function("approx_top_k_estimate", merged, max_items).alias("top"),
    )
