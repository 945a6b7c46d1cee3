"""Incremental bin assignment: add new groups to an existing one, or rebalance it with few moves."""

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit

from evenshelf.operators.keyed import top_k
from evenshelf.operators.packing import assign_to_lightest_bin
from evenshelf.operators.skew import join_null_safe
from evenshelf.scratch import materialize

CANDIDATES_PER_BIN = 256


def extend_assignment(
    weights: DataFrame, existing: DataFrame, key: str, n_bins: int
) -> DataFrame:
    """Add ``bin`` and ``is_new`` columns to every group in ``weights``.

    Groups in ``existing`` (key, bin) keep their bin. New groups are assigned greedily, in
    descending weight order, to the currently least-loaded bin.
    """
    groups = materialize(weights.join(existing.select(key, "bin"), key, "left"))
    existing_groups = groups.where(col("bin").isNotNull())
    new_groups = assign_to_lightest_bin(
        groups.where(col("bin").isNull()).drop("bin"), key, n_bins, existing_groups
    )
    return existing_groups.withColumn("is_new", lit(False)).unionByName(
        new_groups.withColumn("is_new", lit(True))
    )


def plan_rebalancing_moves(
    assignment: DataFrame,
    key: str,
    n_bins: int,
    candidates_per_bin: int = CANDIDATES_PER_BIN,
) -> DataFrame:
    """Return the groups to move in ``assignment`` (key, integer weight, bin), with ``new_bin``.

    Each step moves the largest group that weighs less than the load gap from the most-loaded bin
    to the least-loaded bin, until no such group remains. Ties are broken by lowest source bin,
    highest target bin and lowest key. The maximum load never increases.

    The gap never increases either, so only each bin's largest groups below it can move next. Each
    pass collects ``candidates_per_bin`` of those, plans moves on the driver until an uncollected
    group might be needed, and applies them in Spark. The result does not depend on
    ``candidates_per_bin``.
    """
    groups = materialize(
        assignment.select(key, "weight", "bin", col("bin").alias("new_bin"))
    )
    load_by_bin = dict(groups.groupBy("bin").sum("weight").collect())
    loads = [load_by_bin.get(bin_id, 0) for bin_id in range(n_bins)]
    has_moved = col("bin") != col("new_bin")
    has_converged = False
    while not has_converged:
        is_movable = col("weight").between(1, max(loads) - min(loads) - 1)
        order = [desc("weight"), key]
        candidates = top_k(
            groups.where(is_movable), ["new_bin"], order, candidates_per_bin
        )
        new_bins, has_converged = _run_rebalance_pass(
            candidates.drop("bin").collect(), loads, candidates_per_bin
        )

        schema = groups.select(key, col("new_bin").alias("_home")).schema
        moves = broadcast(
            groups.sparkSession.createDataFrame(list(new_bins.items()), schema)
        )
        updated = join_null_safe(
            groups.where(is_movable | has_moved), moves, [key], "left"
        )
        updated = updated.withColumn("new_bin", coalesce("_home", "new_bin"))
        groups = materialize(updated.drop("_home"))
    return groups.where(has_moved)


def _run_rebalance_pass(
    candidates: Sequence[Row], loads: list[int], candidates_per_bin: int
) -> tuple[dict, bool]:
    """Plan the moves that ``candidates`` fully determine, updating ``loads`` in place.

    Return the new bin of each moved key and whether rebalancing has converged.
    """
    heaps = [[] for _ in loads]
    cutoffs = {}
    new_bins = {}
    for key, weight, bin_id, rank in candidates:
        heapq.heappush(heaps[bin_id], (-weight, key))
        if rank == candidates_per_bin:
            cutoffs[bin_id] = (-weight, key)

    while True:
        source = max(range(len(loads)), key=loads.__getitem__)
        target = min(reversed(range(len(loads))), key=loads.__getitem__)
        heap = heaps[source]
        while heap and -heap[0][0] >= loads[source] - loads[target]:
            heapq.heappop(heap)
        if not heap or heap[0] > cutoffs.get(source, heap[0]):
            return new_bins, source not in cutoffs
        negated_weight, key = group = heapq.heappop(heap)
        heapq.heappush(heaps[target], group)
        new_bins[key] = target
        loads[source] += negated_weight
        loads[target] -= negated_weight
