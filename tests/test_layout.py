import random

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, count, spark_partition_id

from evenshelf import limits
from evenshelf.operators import layout, rebalance
from evenshelf.plans.placing import ShelfAssignment
from evenshelf.queries import layout as reports
from evenshelf.queries import layout_sql
from evenshelf.queries.packing import NUM_BALANCED_PARTITIONS, balance_many_groups
from tests import plain
from tests.support import (
    assert_tables_equal,
    create_df,
    get_executed_plan,
    run_sql,
    settings,
    collect_sorted_rows,
)

GROUP_SIZES = {"a": 9, "b": 7, "c": 6, "d": 5, "e": 5, "f": 4, "g": 3, "h": 2, None: 1}


@pytest.fixture
def rows(spark):
    values = [
        (group, value) for group, size in GROUP_SIZES.items() for value in range(size)
    ]
    return create_df(spark, values[::-1], "shelf string, value long")


def test_balance_partitions_moves_groups_to_assigned_partitions(rows, either_plan):
    weights_df = layout.compute_group_weights(rows, "shelf", [count("*")])
    balanced_df = layout.balance_partitions(rows, "shelf", weights_df, 3)
    assert balanced_df.where(spark_partition_id() != col("bin")).isEmpty()
    assert collect_sorted_rows(balanced_df, "shelf", "value") == collect_sorted_rows(
        rows
    )
    loads_df = layout.with_imbalance(
        layout.compute_partition_loads(balanced_df, 3, {"n": count("*")}), "n"
    )
    assert collect_sorted_rows(loads_df) == [(0, 14, 1.0), (1, 14, 1.0), (2, 14, 1.0)]


@pytest.mark.parametrize("n_keys, tail", [(9, 1.1), (5000, 1.1), (5000, 5)])
def test_bucket_assignment_balances_like_sequential_packing_under_any_limits(
    spark, n_keys, tail
):
    rng = random.Random(n_keys)
    key_weights = [(key, rng.paretovariate(tail) - 1) for key in range(n_keys)]
    weights_df = create_df(spark, key_weights, "key long, weight double")
    assignments = collect_sorted_rows(
        layout.assign_bins_by_bucket(weights_df, "key", 4)
    )
    assert [row[:2] for row in assignments] == key_weights
    _, loads = plain.pack(sorted(dict(key_weights).values(), reverse=True), max_bins=4)
    max_load = max(
        sum(row[1] for row in assignments if row[2] == bin_id) for bin_id in range(4)
    )
    assert max_load <= 1.01 * max(loads)
    with settings(
        spark, {limits.MAX_GROUP_ROWS_KEY: "4", limits.MAX_BROADCAST_BYTES_KEY: "0"}
    ):
        assert (
            collect_sorted_rows(
                layout.assign_bins_by_bucket(weights_df.repartition(3), "key", 4)
            )
            == assignments
        )


@pytest.mark.parametrize("weight", [None, -1.0, float("nan")])
def test_bucket_assignment_rejects_invalid_weight(spark, weight):
    with pytest.raises(ValueError, match="must not be"):
        layout.assign_bins_by_bucket(
            create_df(spark, [(1, weight)], "key long, weight double"), "key", 4
        )


def test_workers_are_balanced_by_learned_cost(spark, either_dir):
    assignments = reports.pack_by_learned_cost(spark, either_dir).toArrow()
    assert_tables_equal(
        assignments.drop_columns("slot"),
        run_sql(layout_sql.EXPECTED_MILLIS, either_dir),
    )
    _, loads = plain.pack(
        sorted(assignments["expected_millis"].to_pylist(), reverse=True), max_bins=16
    )
    assert assignments.to_pandas().groupby("slot")[
        "expected_millis"
    ].sum().max() <= 1.01 * max(loads)


def test_missing_group_weight_raises_by_default(spark, rows):
    weights_df = create_df(spark, [("a", 1)], "shelf string, weight long")
    with pytest.raises(SparkRuntimeException, match="no weight for group"):
        layout.balance_partitions(rows, "shelf", weights_df).collect()


def test_rows_without_a_valid_assignment_are_rejected(spark, rows):
    assignment_df = create_df(
        spark, [("h", 3), (None, 1), ("g", 4)], "shelf string, bin int"
    )
    subset_df = rows.where("shelf IS NULL OR shelf >= 'f'")
    repartitioned_df, rejected_df = layout.repartition_by_assignment(
        subset_df, assignment_df, "shelf", 4
    )
    loads_df = layout.compute_partition_loads(repartitioned_df, 4, {"n": count("*")})
    assert collect_sorted_rows(loads_df) == [(0, 0), (1, 1), (2, 0), (3, 2)]
    assert set(collect_sorted_rows(rejected_df, "shelf", "reason")) == {
        ("f", "no assignment"),
        ("g", "no such partition"),
    }


def test_combined_weight_ignores_all_zero_measure(spark):
    sizes_df = create_df(
        spark, [("a", 4, 0), ("b", 1, 0)], "shelf string, books long, size long"
    )
    assert collect_sorted_rows(
        layout.with_combined_weight(sizes_df, ["books", "size"], "w"), "w"
    ) == [(0.25,), (1.0,)]


def test_apply_per_group_passes_each_group_once_in_ordered_chunks(spark, rows):
    def describe_group(chunks):
        chunk_list = list(chunks)
        values = pd.concat(chunk_list)["value"].tolist()
        return pd.DataFrame(
            [(chunk_list[0]["shelf"].iat[0], values, max(map(len, chunk_list)))]
        )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        schema = "shelf string, seen array<long>, widest int"
        result_df = layout.apply_per_group(
            rows, "shelf", describe_group, schema, ["value"], 3
        )
        assert {row.shelf: (row.seen, row.widest) for row in result_df.collect()} == {
            group: (list(range(size)), min(size, 2))
            for group, size in GROUP_SIZES.items()
        }
        assert get_executed_plan(result_df).count("- Exchange ") == 1


def test_apply_per_group_balances_many_groups_without_global_queue(
    spark, no_single_queue
):
    def count_rows(chunks):
        group_pdf = pd.concat(chunks)
        return pd.DataFrame([(group_pdf["bin"].iat[0], len(group_pdf))])

    df = spark.range(5000).selectExpr("id % 2000 AS key")
    counts_pdf = layout.apply_per_group(
        df, "key", count_rows, "bin int, n long", [], 4
    ).toPandas()
    assert (len(counts_pdf), counts_pdf["n"].sum()) == (2000, 5000)
    assert counts_pdf.groupby("bin")["n"].sum().max() <= 1.01 * 5000 / 4


def assert_balanced(assignments_pdf, n_bins):
    loads = assignments_pdf.groupby("bin")["weight"].agg(["sum", "max"])
    assert assignments_pdf["bin"].between(0, n_bins - 1).all()
    assert (
        (loads["sum"] - loads["max"]) * n_bins <= assignments_pdf["weight"].sum()
    ).all()


def test_hash_range_assignment_is_balanced_and_order_independent(spark):
    rng = random.Random(7)
    key_weights = [(key, int(rng.paretovariate(1.1)) - 1) for key in range(4000)]
    weights_df = create_df(spark, key_weights, "key long, weight long")
    balanced_df = layout.assign_bins_by_hash_range(weights_df, "key", 32)
    assert_balanced(balanced_df.toPandas(), 32)
    assert collect_sorted_rows(balanced_df, "key", "weight") == key_weights
    assert collect_sorted_rows(
        layout.assign_bins_by_hash_range(weights_df.repartition(5), "key", 32)
    ) == collect_sorted_rows(balanced_df)
    zero_weight_df = layout.assign_bins_by_hash_range(
        weights_df.where("weight = 0"), "key", 32
    )
    assert zero_weight_df.select("bin").distinct().count() == 32


def test_balance_many_groups_report(spark, either_dir):
    assignments_pdf = (
        balance_many_groups(spark, either_dir)
        .withColumnRenamed("partition_id", "bin")
        .toPandas()
    )
    expected = run_sql(
        "SELECT item_id FROM weighted_items WHERE weight >= 0 ORDER BY 1", either_dir
    )
    assert sorted(assignments_pdf["item_id"]) == expected["item_id"].to_pylist()
    assert_balanced(assignments_pdf, NUM_BALANCED_PARTITIONS)


def test_hash_partitioning_keeps_each_shelf_in_one_partition(spark, either_dir):
    assignments_pdf = reports.spread_partitions(spark, either_dir).toPandas()
    entries = run_sql("SELECT entry_id FROM shelf_texts ORDER BY 1", either_dir)
    shelf_partitions = assignments_pdf.drop_duplicates(["shelf_url", "partition_id"])
    assert sorted(assignments_pdf["entry_id"]) == entries["entry_id"].to_pylist()
    assert shelf_partitions["shelf_url"].is_unique
    assert (
        shelf_partitions["partition_id"].value_counts().max()
        <= 2 * len(shelf_partitions) / 228 + 8
    )


@pytest.mark.parametrize("heaviest, candidates", [(6, 9), (1000, 9), (1000, 100)])
def test_rebalancing_moves_match_sequential_reference(spark, heaviest, candidates):
    rng = random.Random(heaviest)
    weights = {f"k{number}": rng.randrange(heaviest) for number in range(80)}
    initial_bins = {key: rng.choice([0, 0, 0, 1, 3]) for key in weights}
    assignments = [(key, weights[key], initial_bins[key]) for key in weights]
    moves_df = rebalance.plan_rebalancing_moves(
        create_df(spark, assignments, "key string, weight long, bin int"),
        "key",
        7,
        candidates,
    )
    final_bins = plain.rebalance_bins(weights, initial_bins, 7)
    assert collect_sorted_rows(moves_df, "key", "new_bin") == sorted(
        final_bins.items() - initial_bins.items()
    )


def test_improve_balance_report(spark, either_dir):
    initial_pdf = (
        run_sql(layout_sql.EXTENDED_ASSIGNMENT, either_dir)
        .to_pandas()
        .set_index("shelf_url")
    )
    sizes = initial_pdf["n_bytes"].to_dict()
    slots = initial_pdf["slot"].to_dict()
    final_slots = plain.rebalance_bins(sizes, slots, 16)
    expected = sorted(
        (shelf, sizes[shelf], slots[shelf], final_slots[shelf]) for shelf in sizes
    )
    assert collect_sorted_rows(reports.improve_balance(spark, either_dir)) == expected


def test_extending_stored_assignment_is_idempotent(spark, tmp_path):
    assignment = ShelfAssignment(spark, str(tmp_path), 3)
    assignment.upsert(
        create_df(spark, [("old", 2), ("retired", 1)], "shelf_url string, bin int")
    )
    weights_df = create_df(
        spark,
        [("old", 5), ("x", 9), ("y", 4), ("z", 1)],
        "shelf_url string, weight long",
    )
    assert collect_sorted_rows(
        assignment.extend(weights_df).where("is_new"), "shelf_url"
    ) == [("x",), ("y",), ("z",)]
    versions = assignment.tables.versions()
    assert assignment.extend(weights_df).where("is_new").isEmpty()
    assert assignment.tables.versions() == versions
    assert collect_sorted_rows(assignment.read()) == [
        ("old", 2),
        ("retired", 1),
        ("x", 1),
        ("y", 0),
        ("z", 0),
    ]
