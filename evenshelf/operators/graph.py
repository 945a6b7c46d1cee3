"""Graph algorithms over an edge table with the columns ``source`` and ``target``."""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from evenshelf.operators.skew import estimate_table_bytes, with_join_hint, union_all
from evenshelf.scratch import (
    materialize,
    materialize_measuring,
    materialize_with_metrics_using,
    store_table,
)

_MAX_UNMERGED_LEVELS = 8
_EDGES_PER_TASK = 20_000


def compute_shortest_depths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes``, with its minimum hop count as ``depth``.

    Runs a breadth-first search that materializes each level once and stops when a level is empty.
    """
    edges = materialize(edges.select(col("source").alias("node"), "target").distinct())
    frontier = materialize(
        start_nodes.select("node").distinct().withColumn("depth", lit(0))
    )
    levels = [frontier]
    for depth in count(1):
        if len(levels) == _MAX_UNMERGED_LEVELS:
            levels = [materialize(union_all(levels))]
        visited = union_all(levels)
        targets = edges.join(frontier, "node", "left_semi").select(
            col("target").alias("node")
        )
        unvisited = targets.distinct().join(visited, "node", "left_anti")
        level = unvisited.withColumn("depth", lit(depth))
        frontier, frontier_size = materialize_measuring(level, F.count("*"))
        if not frontier_size:
            return visited
        levels.append(frontier)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, identified by a member node.

    Each pass contracts every node into the lowest-hashing node among itself and its neighbours,
    until no edges remain. This shrinks any graph by a constant factor per pass, including long
    chains (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges, n_edges = _stored(_to_undirected_edges(edges))
    contractions = []
    while n_edges or not contractions:
        # Most passes have few edges, so coalesce to avoid spending their time on empty tasks.
        n_tasks = n_edges // _EDGES_PER_TASK + 1
        edges = edges.coalesce(n_tasks)
        leaders = _lowest_neighbours(edges, seed=len(contractions)).coalesce(n_tasks)
        leaders, n_bytes = materialize_measuring(leaders, estimate_table_bytes(leaders))
        contractions.append((leaders, n_bytes))
        for endpoint in ("source", "target"):
            edges = edges.join(
                with_join_hint(leaders.toDF(endpoint, "leader"), n_bytes), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges, n_edges = _stored(_to_undirected_edges(edges).coalesce(n_tasks))

    labels, n_bytes = contractions.pop()
    for leaders, n_leader_bytes in reversed(contractions):
        leader_labels = with_join_hint(labels.toDF("leader", "component"), n_bytes)
        joined = leaders.join(leader_labels, "leader", "left")
        labels = joined.select("node", coalesce("component", "leader"))
        n_bytes = n_leader_bytes
    return labels.toDF("node", "component")


def _stored(edges: DataFrame) -> tuple[DataFrame, int]:
    """Store the edges as a table whose size Spark knows, and return it with the edge count.

    A checkpoint would keep the planner's size estimate, which every join multiplies. Its digit
    count would triple with each pass, until it consumed all of the driver's time and memory.
    """
    return materialize_with_metrics_using(
        partial(store_table, label="edges"), edges, F.count("*")
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    normalized = edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return normalized.where(col("source") != col("target")).distinct()


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("leader")
        )

    min_endpoint = least(build_sort_key("source"), build_sort_key("target")).alias(
        "offer"
    )
    candidates = edges.select(
        explode(array("source", "target")).alias("node"), min_endpoint
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))
