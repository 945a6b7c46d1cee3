"""Spherical k-means clustering of books by their term-weight vectors.

Each centroid has a weight for every vocabulary term, and the vocabulary grows with the corpus.
Centroids are therefore stored in a table and joined on term, so no task holds them as dense arrays.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    first,
    get,
    lit,
    min_by,
    posexplode,
    when,
    zip_with,
)

from evenshelf.functions.numbers import total
from evenshelf.operators.skew import (
    TieredLookup,
    prepare_lookup_table,
    estimate_table_bytes,
    with_join_hint,
)
from evenshelf.operators.vectors import compute_dot_products, fingerprint, sum_by_label
from evenshelf.scratch import materialize, materialize_measuring

_EPSILON = 1e-12


class Clustering(NamedTuple):
    """Each document's cluster and similarity to its centroid, and the centroids' term weights."""

    members: DataFrame
    centres: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    key: str,
    n_clusters: int = 16,
    tolerance: float = 0.001,
    max_unconverged_fraction: float = 0.04,
) -> Clustering:
    """Cluster unit vectors, keeping duplicates together and avoiding empty clusters if possible.

    Iteration stops when at most ``max_unconverged_fraction`` of the documents are closer to another
    centroid than to their own by more than ``tolerance``.
    """
    vectors = materialize(vectors.withColumn("vector_id", fingerprint()))
    distinct_vectors = materialize(
        vectors.groupBy("vector_id").agg(
            count("*").alias("copies"),
            first("terms").alias("terms"),
            first("weights").alias("weights"),
        )
    )
    assignments = prepare_lookup_table(
        _initialize_clusters(distinct_vectors, n_clusters)
    )
    while True:
        labelled = distinct_vectors.join(assignments, "vector_id")
        cluster_sums = sum_by_label(labelled, "cluster", n_clusters, col("copies"))
        scored = _score_assignments(labelled, cluster_sums, n_clusters)
        scored, n_bytes = materialize_measuring(scored, estimate_table_bytes(scored))
        cluster_stats = (
            scored.groupBy("cluster")
            .agg(
                F.sum("copies").alias("size"),
                total(when(col("gain") > tolerance, col("copies"))).alias("unsettled"),
                when(F.min("gain") > _EPSILON, min_by("vector_id", "gain")).alias(
                    "last_member"
                ),
            )
            .collect()
        )
        if (
            sum(
                row.unsettled - max_unconverged_fraction * row.size
                for row in cluster_stats
            )
            <= 0
        ):
            break
        # If reassignment would remove all of a cluster's members, pin the one with the lowest gain.
        pinned_ids = [row.last_member for row in cluster_stats if row.last_member]
        keeps_cluster = (col("gain") <= _EPSILON) | col("vector_id").isin(pinned_ids)
        next_cluster = when(keeps_cluster, col("cluster")).otherwise(col("nearest"))
        assignments = with_join_hint(
            scored.select("vector_id", next_cluster.alias("cluster")), n_bytes
        )

    sizes = {row.cluster: row.size for row in cluster_stats}
    size = get(
        lit([sizes.get(cluster_id, 1) for cluster_id in range(n_clusters)]),
        col("cluster"),
    )
    term_sums = cluster_sums.table().select(
        "term", posexplode("sums").alias("cluster", "sum")
    )
    return Clustering(
        vectors.join(scored, "vector_id").select(key, "cluster", "similarity"),
        term_sums.where("sum != 0").select(
            "cluster", "term", (col("sum") / size).alias("weight")
        ),
    )


def _initialize_clusters(distinct_vectors: DataFrame, n_clusters: int) -> DataFrame:
    """Seed clusters from the lowest fingerprints and assign other vectors to the nearest seed."""
    seed_rows = (
        distinct_vectors.select("vector_id").orderBy("vector_id").take(n_clusters)
    )
    seed_ids = lit([row.vector_id for row in seed_rows]).cast("array<string>")
    seed_idx = array_position(seed_ids, col("vector_id")).cast("int") - 1
    labelled = distinct_vectors.withColumn("own", seed_idx)
    cluster_sums = sum_by_label(
        labelled.where(col("own") >= 0), "own", n_clusters, lit(1.0)
    )
    dot_products = compute_dot_products(
        labelled, ["vector_id", "own"], cluster_sums, n_clusters
    )
    cluster = when(col("own") >= 0, col("own")).otherwise(_argmax("dots"))
    return dot_products.select("vector_id", cluster.alias("cluster"))


def _score_assignments(
    labelled: DataFrame, cluster_sums: TieredLookup, n_clusters: int
) -> DataFrame:
    """Return each vector's similarity to its centroid, nearest cluster and reassignment gain."""
    squared_norms = (
        cluster_sums.table()
        .agg(*(total(get("sums", n) ** 2) for n in range(n_clusters)))
        .first()
    )
    inverse_norms = lit(
        [1 / math.sqrt(sq_norm) if sq_norm else 0.0 for sq_norm in squared_norms]
    )
    passthrough_cols = ["vector_id", "copies", "cluster"]
    cosines = compute_dot_products(
        labelled, passthrough_cols, cluster_sums, n_clusters
    ).withColumn(
        "cosines", zip_with("dots", inverse_norms, lambda dot, scale: dot * scale)
    )
    similarity = get("cosines", col("cluster"))
    return cosines.select(
        *passthrough_cols,
        similarity.alias("similarity"),
        _argmax("cosines").alias("nearest"),
        (array_max("cosines") - similarity).alias("gain"),
    )


def _argmax(array_col: str) -> Column:
    return array_position(array_col, array_max(array_col)).cast("int") - 1
