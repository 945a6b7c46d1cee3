"""Measure shelf skew and balance shelves across partitions and workers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id

from evenshelf.functions.text import byte_length
from evenshelf.models.shelf_cost import ShelfCost
from evenshelf.operators import layout, rebalance, shelf_loads, timings
from evenshelf.plans.placing import ShelfAssignment
from evenshelf.queries import inputs
from evenshelf.queries.inputs import NUM_WORKERS
from evenshelf.scratch import materialize, new_scratch_path
from evenshelf.sources.tables import read_table, save


def shelf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shelf costs from the manifest alone, by book count, bytes and blends of both."""
    return shelf_loads.shelf_weights(inputs.manifest(spark, data_dir))


def compare_shelf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how evenly bin packing distributes books and bytes under each weighting."""
    return shelf_loads.compare_weightings(inputs.manifest(spark, data_dir), NUM_WORKERS)


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the manifest's load per partition, as stored and after bin packing."""
    return shelf_loads.partition_load_report(
        read_table(spark, data_dir, "manifest_lines"), NUM_WORKERS
    )


def shelf_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shelf size skew and the useful partition count when shelves are not split."""
    sizes = inputs.compute_shelf_sizes(spark, data_dir).toDF(
        "shelf_url", "books", "bytes"
    )
    profile = layout.profile_skew(sizes, "shelf_url")
    return profile.withColumnsRenamed(
        {"n_groups": "n_shelves", "largest_group": "largest_shelf"}
    )


def balance_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack shelves into 16 partitions by books and bytes; return each entry's partition id."""
    texts = read_table(spark, data_dir, "shelf_texts")
    weights = layout.compute_group_weights(
        texts, "shelf_url", [count("*"), F.sum(byte_length("body"))]
    )
    return _get_partition_ids(
        layout.balance_partitions(texts, "shelf_url", weights, NUM_WORKERS)
    )


def spread_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash shelves into many partitions regardless of size; return each entry's partition id."""
    texts = read_table(spark, data_dir, "shelf_texts")
    return _get_partition_ids(layout.repartition_by_hash(texts, "shelf_url"))


def repartition_by_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition by each shelf's latest worker; return entry partition ids (null if rejected)."""
    texts = read_table(spark, data_dir, "shelf_texts")
    slots = _get_latest_slots(spark, data_dir)
    repartitioned, unassigned = layout.repartition_by_assignment(
        texts, slots, "shelf_url", NUM_WORKERS
    )
    rejects = save(unassigned, new_scratch_path(spark, "rejects")).select(
        "entry_id", "shelf_url"
    )
    return _get_partition_ids(repartitioned).unionByName(
        rejects, allowMissingColumns=True
    )


def extend_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign existing shelves to their latest worker and new shelves to the least loaded one."""
    assignment = ShelfAssignment(
        spark, new_scratch_path(spark, "assignment"), NUM_WORKERS
    )
    assignment.upsert(_get_latest_slots(spark, data_dir))
    assigned_shelves = assignment.extend(_compute_byte_weights(spark, data_dir))
    return assigned_shelves.withColumnsRenamed({"weight": "n_bytes", "bin": "slot"})


def improve_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a small set of moves that rebalances the extended assignment.

    Return the old and new slot of every shelf.
    """
    weights = _compute_byte_weights(spark, data_dir)
    latest_slots = _get_latest_slots(spark, data_dir)
    assigned_shelves = materialize(
        rebalance.extend_assignment(weights, latest_slots, "shelf_url", NUM_WORKERS)
    )
    planned_moves = rebalance.plan_rebalancing_moves(
        assigned_shelves, "shelf_url", NUM_WORKERS
    )
    moves = save(planned_moves, new_scratch_path(spark, "moves"))
    return assigned_shelves.join(
        moves.select("shelf_url", "new_bin"), "shelf_url", "left"
    ).select(
        "shelf_url",
        col("weight").alias("n_bytes"),
        col("bin").alias("old_slot"),
        coalesce("new_bin", "bin").alias("new_slot"),
    )


def straggler_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each worker's input size and busy time in past runs, flagging each run's straggler."""
    return timings.build_straggler_report(read_table(spark, data_dir, "shelf_timings"))


def learn_shelf_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a cost model on timings before the cutoff; predict run times for the rest."""
    attempts = read_table(spark, data_dir, "shelf_timings").dropna(
        subset=["n_books", "n_bytes"]
    )
    is_training = col("started_at") < lit(inputs.LIBRARY_SPLIT_TIME)
    cost_model = ShelfCost.fit(attempts.where(is_training))
    cost_model.save(spark, new_scratch_path(spark, "shelf-cost"))
    predicted_millis = cost_model.predicted_millis().alias("predicted_millis")
    return attempts.where(~is_training).select(
        "timing_id", "shelf_url", predicted_millis
    )


def pack_by_learned_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack shelves onto workers by predicted run time, using a model fitted on all timings."""
    cost_model = ShelfCost.fit(read_table(spark, data_dir, "shelf_timings"))
    sizes = materialize(inputs.compute_shelf_sizes(spark, data_dir))
    weights = sizes.withColumn("weight", cost_model.packing_weight())
    assigned_shelves = layout.assign_bins_by_bucket(weights, "shelf_url", NUM_WORKERS)
    return assigned_shelves.withColumnsRenamed(
        {"weight": "expected_millis", "bin": "slot"}
    )


def _get_latest_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return timings.last_slots(read_table(spark, data_dir, "shelf_timings"), NUM_WORKERS)


def _compute_byte_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.compute_shelf_sizes(spark, data_dir).select(
        "shelf_url", col("n_bytes").alias("weight")
    )


def _get_partition_ids(entries: DataFrame) -> DataFrame:
    return entries.select(
        "entry_id", "shelf_url", spark_partition_id().alias("partition_id")
    )
