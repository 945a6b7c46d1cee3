"""Capacity planning: the number of workers a load needs and the minimum capacity it fits in."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, greatest, lit, when

from evenshelf.functions.numbers import ceil_div
from evenshelf.operators.packing import pack_heaviest_first
from evenshelf.operators.skew import TieredLookup, attach, get_parallelism, union_all
from evenshelf.scratch import materialize, materialize_measuring

_STEPS_PER_PASS = 7


def sweep_bin_counts(
    items: DataFrame, key_col: str, bin_counts: Sequence[int]
) -> DataFrame:
    """Return the bins used, the peak load and its lower bound for each bin count ``n``."""
    if min(bin_counts) < 1:
        raise ValueError(f"every bin count must be at least 1, not {min(bin_counts)}")
    trials = materialize(items).select(
        key_col, "weight", explode(lit(list(bin_counts))).alias("n")
    )
    bins = (
        pack_heaviest_first(trials, ["n"], key_col, max_bins=col("n"))
        .groupBy("n", "bin")
        .agg(F.sum("weight").alias("load"), F.max("weight").alias("heaviest"))
    )
    return bins.groupBy("n").agg(
        (F.max("bin") + 1).alias("n_bins"),
        F.max("load").alias("peak_load"),
        greatest(F.max("heaviest"), ceil_div(F.sum("load"), col("n"))).alias(
            "lower_bound"
        ),
    )


def split_heavy_groups(
    items: DataFrame, group_col: str, key_col: str, n_workers: int
) -> DataFrame:
    """Split each group into slices of whole items that fit one worker's share of the total weight.

    Adds each item's ``slice`` and its group's ``n_slices``. The slice capacity is the total weight
    divided by ``n_workers``, or the maximum item weight if that is larger.
    """
    capacity_expr = greatest(ceil_div(F.sum("weight"), n_workers), F.max("weight"))
    items, capacity = materialize_measuring(items, capacity_expr)
    sliced = materialize(pack_heaviest_first(items, [group_col], key_col, capacity))
    slice_counts = sliced.groupBy(group_col).agg((F.max("bin") + 1).alias("n_slices"))
    with_counts = TieredLookup.of(slice_counts, [group_col], "n_slices").attach(sliced)
    return with_counts.withColumnRenamed("bin", "slice")


def find_min_capacity(items: DataFrame, scope_col: str, n_bins: int) -> DataFrame:
    """Binary-search each scope for a capacity at which first-fit decreasing fits ``n_bins``.

    The search runs from ``lower_bound``, below which no packing can fit, to twice that. Returns
    the ``capacity`` found, with the resulting n_bins and peak_load.

    Spark counts and sorts each scope's integer weights, and a task streams through them once per
    pass. A pass evaluates every capacity that the next few bisection steps could need, and keeps
    only ``n_bins`` loads in memory for each.
    """
    if n_bins < 1:
        raise ValueError(f"the bin count must be at least 1, not {n_bins}")
    state_cols = [scope_col, "lower_bound", "low", "capacity"]

    def narrow_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = [
            (
                scope,
                lower_bound,
                *_bisect_capacity((row[-2:] for row in runs), low, high, n_bins),
            )
            for (scope, lower_bound, low, high), runs in groupby(
                rows, lambda row: row[:-2]
            )
        ]
        if results:
            yield pa.record_batch(
                list(zip(*results)), [*state_cols, "n_bins", "peak_load"]
            )

    weight_counts = materialize(items.groupBy(scope_col, "weight").count())
    min_capacity = greatest(
        F.max("weight"), ceil_div(F.sum(col("weight") * col("count")), n_bins)
    )
    max_capacity = when(F.sum("count") <= n_bins, min_capacity).otherwise(
        2 * min_capacity
    )
    pending = (
        weight_counts.groupBy(scope_col)
        .agg(min_capacity, min_capacity, max_capacity)
        .toDF(*state_cols)
    )
    schema = pending.withColumns({"n_bins": col("low"), "peak_load": col("low")}).schema

    converged_dfs, n_pending = [], 1
    while n_pending:
        pass_input = attach(
            weight_counts, pending.select(*state_cols), [scope_col], "inner"
        )
        pass_input = pass_input.select(*state_cols, "weight", "count").repartition(
            get_parallelism(items), scope_col
        )
        narrowed = pass_input.sortWithinPartitions(
            scope_col, desc("weight")
        ).mapInArrow(narrow_bounds, schema)
        is_pending = col("low") < col("capacity")
        narrowed, n_pending = materialize_measuring(narrowed, count_if(is_pending))
        converged_dfs.append(narrowed.where(~is_pending))
        pending = narrowed.where(is_pending)
    return (
        union_all(converged_dfs)
        .drop("low")
        .withColumn("n_bins", col("n_bins").cast("int"))
    )


def _bisect_capacity(
    runs: Iterable[tuple[int, int]], low: int, high: int, n_bins: int
) -> tuple[int, ...]:
    """Scan the (weight, count) runs once; return new low and high, and bins and peak load at high."""
    capacities = [high, *_bisection_midpoints(low, high, _STEPS_PER_PASS)]
    free_capacity = np.tile(np.array(capacities, np.int64), (n_bins, 1))
    n_unplaced = np.zeros(len(capacities), np.int64)
    for weight, count in runs:
        if weight:
            n_placed = np.minimum(np.cumsum(free_capacity // weight, axis=0), count)
            n_unplaced += count - n_placed[-1]
            n_placed[1:] -= n_placed[:-1]
            free_capacity -= n_placed * weight

    for _ in range(_STEPS_PER_PASS):
        if low < high:
            mid = (low + high) // 2
            low, high = (
                (mid + 1, high) if n_unplaced[capacities.index(mid)] else (low, mid)
            )
    loads = high - free_capacity[:, capacities.index(high)]
    return low, high, max(int(np.count_nonzero(loads)), 1), int(loads.max())


def _bisection_midpoints(low: int, high: int, n_steps: int) -> list[int]:
    if low >= high or not n_steps:
        return []
    mid = (low + high) // 2
    left = _bisection_midpoints(low, mid, n_steps - 1)
    right = _bisection_midpoints(mid + 1, high, n_steps - 1)
    return [mid, *left, *right]
