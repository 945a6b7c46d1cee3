"""Partition a skewed table so that per-group work is balanced across partitions.

Hash partitioning balances the number of groups per partition, not their weight. These operators
compute group weights, bin-pack one row per group, and then shuffle the data once, using the bin as
the partition ID. The heaviest single group is a lower bound on the maximum partition load.
"""

import heapq
import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    pmod,
    raise_error,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from evenshelf.functions.numbers import ceil_div, floor_div, total
from evenshelf.operators.bins import FirstFitPacker
from evenshelf.operators.keyed import ValidationResult, split_valid_rows
from evenshelf.operators.packing import pack_heaviest_first
from evenshelf.operators.skew import attach, get_parallelism, with_offset
from evenshelf.scratch import materialize, materialize_measuring

GroupFunction = Callable[[Iterator[pd.DataFrame]], pd.DataFrame]

PACKED_PARTITIONS = 16
SPREAD_PARTITIONS = 228
_HASH_BUCKETS = 65_536
_BUCKETS_PER_BIN = 256
_BUCKET_ASSIGNMENT_SCHEMA = pa.schema({"_lot": pa.int64(), "bin": pa.int32()})


def combine_measures(divisors: Mapping[str, float | None]) -> Column:
    """Divide each column by its divisor and sum the results. A 0 or None divisor contributes 0."""
    return sum(
        col(name) / divisor if divisor else lit(0.0)
        for name, divisor in divisors.items()
    )


def with_combined_weight(
    sizes: DataFrame, measures: Sequence[str], output_col: str
) -> DataFrame:
    """Materialize ``sizes`` and add the sum of ``measures``, each normalized by its maximum."""
    sizes, *max_values = materialize_measuring(sizes, *map(F.max, measures))
    return sizes.withColumn(
        output_col, combine_measures(dict(zip(measures, max_values)))
    )


def compute_group_weights(
    df: DataFrame, group_col: str, measures: Sequence[Column]
) -> DataFrame:
    """Compute each group's ``weight``: a single aggregate, or the max-normalized sum of several."""
    if len(measures) == 1:
        return materialize(df.groupBy(group_col).agg(measures[0].alias("weight")))
    measure_cols = [f"_measure_{i}" for i in range(len(measures))]
    sizes = df.groupBy(group_col).agg(
        *(m.alias(name) for m, name in zip(measures, measure_cols))
    )
    return with_combined_weight(sizes, measure_cols, "weight").select(
        group_col, "weight"
    )


def repartition_by_assignment(
    df: DataFrame, assignment: DataFrame, group_col: str, n_partitions: int
) -> ValidationResult:
    """Repartition rows according to ``assignment`` (group, bin) and add the ``bin`` column.

    Rows with a missing or out-of-range bin are rejected rather than sent to a default partition.
    """
    assigned = attach(
        df, assignment.select(group_col, col("bin").cast("int")), [group_col]
    )
    rejection_reason = when(col("bin").isNull(), "no assignment").when(
        ~col("bin").between(0, n_partitions - 1), "no such partition"
    )
    accepted, rejected = split_valid_rows(assigned, rejection_reason)
    return ValidationResult(
        accepted.repartitionById(n_partitions, "bin"), rejected.drop("bin")
    )


def balance_partitions(
    df: DataFrame, group_col: str, weights: DataFrame, n_bins: int = PACKED_PARTITIONS
) -> DataFrame:
    """Pack whole groups into ``n_bins`` partitions by ``weights`` (group, weight); add ``bin``.

    The heaviest group sets the capacity, so trailing partitions stay empty when fewer bins give
    the same run time. A group without a weight fails the job.
    """
    return _repartition_with_fallback(
        df, assign_bins_sequentially(weights, group_col, n_bins), group_col, n_bins
    )


def assign_bins_sequentially(weights: DataFrame, key: str, n_bins: int) -> DataFrame:
    """Add each key's ``bin`` as used by ``balance_partitions``. One task packs all the keys."""
    return pack_heaviest_first(weights, [], key, max_bins=n_bins)


def assign_bins_by_bucket(
    weights: DataFrame, key: str, n_bins: int, spread: bool = False
) -> DataFrame:
    """Assign a ``bin`` to any number of keys, about as evenly as sequential packing would.

    Each key heavy enough to affect the balance gets its own bucket, and those buckets are packed
    heaviest first. The other keys are hashed into shared buckets, which then even out the loads.
    There are at most ``_BUCKETS_PER_BIN * n_bins`` buckets of each kind. ``weights`` is scanned
    three times.

    With ``spread``, a heavy key goes to the least-loaded bin rather than the first one that fits.
    """
    if n_bins < 1:
        raise ValueError(f"the bin count must be at least 1, not {n_bins}")
    weight = col("weight").cast("double")
    n_buckets = _BUCKETS_PER_BIN * n_bins
    is_valid = coalesce(weight.between(0, sys.float_info.max), lit(False))
    total_weight, n_invalid = weights.agg(total(weight), count_if(~is_valid)).first()
    if n_invalid:
        raise ValueError("weights must not be null, negative or infinite")

    # Round the threshold to a power of two so that floating-point summation order doesn't shift it.
    is_heavy = weight > 2.0 ** math.frexp(total_weight / n_buckets)[1]
    dedicated_bucket = xxhash64(key).bitwiseOR(-(2**63))
    bucketed = weights.withColumn(
        "_lot",
        when(is_heavy, dedicated_bucket).otherwise(pmod(xxhash64(key), lit(n_buckets))),
    )
    bucket_weights = bucketed.groupBy("_lot").agg(F.sum(weight)).collect()
    bin_by_bucket = _assign_buckets(dict(bucket_weights), n_bins, spread)
    table = pa.table(
        [list(bin_by_bucket), list(bin_by_bucket.values())],
        schema=_BUCKET_ASSIGNMENT_SCHEMA,
    )
    assignment = broadcast(weights.sparkSession.createDataFrame(table))
    return bucketed.join(assignment, "_lot").drop("_lot")


def repartition_by_hash(
    df: DataFrame, group_col: str, n_partitions: int = SPREAD_PARTITIONS
) -> DataFrame:
    """Hash-partition rows by group, ignoring group weights."""
    return df.repartition(n_partitions, group_col)


def assign_bins_by_hash_range(weights: DataFrame, key: str, n_bins: int) -> DataFrame:
    """Assign each key a ``bin`` fully in parallel, for inputs too large to pack sequentially.

    Keys are ordered by hash and split into ``n_bins`` contiguous ranges of equal integer weight.
    A bin therefore exceeds an even share by less than the weight of its heaviest key.
    """
    hashed = weights.withColumn("_bucket", pmod(xxhash64(key), lit(_HASH_BUCKETS)))
    # This window and the broadcast hold at most _HASH_BUCKETS rows, regardless of input size.
    global_window = Window.partitionBy()
    buckets = (
        hashed.groupBy("_bucket")
        .agg(F.sum("weight").alias("_sum"))
        .select(
            "_bucket",
            (F.sum("_sum").over(global_window.orderBy("_bucket")) - col("_sum")).alias(
                "_start"
            ),
            ceil_div(F.sum("_sum").over(global_window), n_bins).alias("_share"),
        )
    )
    running_weight = F.sum("weight").over(Window.partitionBy("_bucket").orderBy(key))
    range_bin = floor_div(col("_start") + running_weight - col("weight"), col("_share"))
    bin_id = when(col("weight") > 0, range_bin).otherwise(col("_bucket") % n_bins)
    return hashed.join(broadcast(buckets), "_bucket").select(
        *weights.columns, bin_id.cast("int").alias("bin")
    )


def apply_per_group(
    df: DataFrame,
    group_col: str,
    func: GroupFunction,
    schema: StructType | str,
    order: Sequence[str] = (),
    n_partitions: int | None = None,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Call ``func`` once per group, over partitions balanced by row count.

    ``func`` receives the group as an iterator of pandas chunks, sorted by ``order``, and returns a
    pandas DataFrame matching ``schema``. A large group need not fit in memory, but a single task
    still reads all of it. For splittable work, use an aggregate or ``folding.aggregate_per_group``.

    ``df`` is scanned twice, the first time only to count rows. If that is expensive, pass
    ``weights`` (group, weight) from a cheaper source. A group without a weight fails the job.
    """

    def apply_func(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield func(chunks)

    n_partitions = n_partitions or get_parallelism(df)
    if weights is None:
        weights = compute_group_weights(df, group_col, [count("*")])
    assignment = assign_bins_by_bucket(weights, group_col, n_partitions, spread=True)
    # Include bin in the grouping keys so that Spark preserves the balanced partitioning.
    return (
        _repartition_with_fallback(df, assignment, group_col, n_partitions)
        .sortWithinPartitions(group_col, "bin", *order)
        .groupBy(group_col, "bin")
        .applyInPandas(apply_func, schema)
    )


def compute_partition_loads(
    df: DataFrame, n_partitions: int, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate ``measures`` by physical partition, reporting 0 for empty partitions."""
    loads = df.groupBy(spark_partition_id().alias("partition_id")).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    partition_ids = df.sparkSession.range(0, n_partitions, 1, 1)
    partitions = partition_ids.select(col("id").cast("int").alias("partition_id"))
    return partitions.join(loads, "partition_id", "left").fillna(0)


def with_imbalance(loads: DataFrame, measure: str) -> DataFrame:
    """Add ``imbalance``: the ratio of maximum to mean load, or null if the mean is 0."""
    loads, ratio = materialize_measuring(
        loads, try_divide(F.max(measure), avg(measure))
    )
    return loads.withColumn("imbalance", lit(ratio).cast("double"))


def profile_skew(sizes: DataFrame, group_col: str) -> DataFrame:
    """Compute skew statistics for each size column of a table with one row per group.

    ``useful_partitions`` is the partition count beyond which the largest group alone determines
    the run time. The median is exact, and is computed from cumulative counts of the sizes.
    """
    size, n_groups = col("size"), F.sum("n")
    histogram = materialize(
        sizes.unpivot(group_col, None, "measure", "size")
        .groupBy("measure", "size")
        .agg(count("*").alias("n"), F.min(group_col).alias("first_group"))
    )
    with_totals = attach(
        histogram,
        histogram.groupBy("measure").agg(n_groups.alias("n_all")),
        ["measure"],
    )
    ranked = with_offset(with_totals, ["measure"], ["size"], "n_before", col("n"))
    is_median = col("n_all").between(
        2 * col("n_before"), 2 * (col("n_before") + col("n"))
    )
    total_size = F.sum(size * col("n"))
    return ranked.groupBy("measure").agg(
        n_groups.alias("n_groups"),
        total_size.alias("total"),
        avg(when(is_median, size)).alias("median"),
        F.max(size).alias("largest"),
        max_by("first_group", size).alias("largest_group"),
        try_divide(F.max(size), total_size / n_groups).alias("max_to_mean"),
        when(total_size > 0, ceil_div(total_size, F.max(size))).alias(
            "useful_partitions"
        ),
    )


def _assign_buckets(
    weights: Mapping[int, float], n_bins: int, spread: bool
) -> dict[int, int]:
    """Map each bucket to a bin. Buckets dedicated to a single heavy key have negative IDs."""
    sorted_buckets = sorted(weights, key=lambda bucket: (-weights[bucket], bucket))
    packer = FirstFitPacker(max_bins=n_bins)
    loads = [0.0] * n_bins
    bin_by_bucket = {}
    if spread:
        packer.capacity = -1.0
        for bin_id in range(n_bins):
            packer.restore(bin_id, 0.0)
    for bucket in (bucket for bucket in sorted_buckets if bucket < 0):
        packer.capacity = packer.capacity or weights[bucket]
        bin_by_bucket[bucket], loads[bin_by_bucket[bucket]] = packer.place(
            weights[bucket]
        )
    load_heap = sorted((load, 0, bin_id) for bin_id, load in enumerate(loads))
    for bucket in (bucket for bucket in sorted_buckets if bucket >= 0):
        load, n_buckets, bin_by_bucket[bucket] = load_heap[0]
        heapq.heapreplace(
            load_heap, (load + weights[bucket], n_buckets + 1, bin_by_bucket[bucket])
        )
    return bin_by_bucket


def _repartition_with_fallback(
    df: DataFrame, assignment: DataFrame, group_col: str, n_partitions: int
) -> DataFrame:
    # Fail on a missing bin, because Spark silently sends a null partition ID to partition 0.
    missing_weight_error = raise_error(
        format_string("no weight for group %s", group_col)
    )
    assigned = attach(df, assignment.select(group_col, "bin"), [group_col])
    return assigned.withColumn(
        "bin", coalesce("bin", missing_weight_error)
    ).repartitionById(n_partitions, "bin")
