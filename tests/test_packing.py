import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from evenshelf import limits
from evenshelf.operators import capacity, packing
from evenshelf.queries import packing as reports
from evenshelf.queries.shared_sql import QUEUED_ITEMS
from tests import plain
from tests.support import create_df, run_sql, settings, collect_sorted_rows

ITEM_SCHEMA = "scope string, key long, weight long"

# Each case is (weights in packing order, max bins, capacity, expected bin per item).
EXAMPLE_CASES = {
    "exact fill": (
        [9, 8, 7, 6, 5, 4, 3, 2, 1, 0],
        None,
        None,
        [0, 1, 2, 3, 4, 4, 3, 2, 1, 0],
    ),
    "partial last bin": (
        [9, 7, 6, 5, 5, 4, 3, 2, 1],
        None,
        9,
        [0, 1, 2, 3, 4, 3, 2, 1, 4],
    ),
    "three bins": ([9, 7, 6, 5, 5, 4, 3, 2, 1], 3, 9, [0, 1, 2, 2, 1, 0, 2, 1, 0]),
    "a tie goes to the last bin": ([5, 5, 5, 1], 3, None, [0, 1, 2, 2]),
    "fewer bins than allowed": ([10, 1, 1], 3, None, [0, 1, 1]),
    "oversized first item": ([12, 3], None, 9, [1, 0]),
    "the first weight is the capacity": ([2, 5, 1], None, None, [0, 1, 2]),
    "not always the fewest bins": ([4, 4, 3, 3, 3, 3], None, 10, [0, 0, 1, 1, 1, 2]),
}


def generate_random_scopes(scope_sizes, seed=4):
    rng = random.Random(seed)
    return {
        scope: rng.choices([0, 1, 3, 3, 4, 7, 12], k=size)
        for scope, size in scope_sizes.items()
    }


def create_items_df(spark, weights_by_scope):
    rows = [
        (scope, key, weight)
        for scope in weights_by_scope
        for key, weight in enumerate(weights_by_scope[scope])
    ]
    return create_df(spark, random.Random(5).sample(rows, len(rows)), ITEM_SCHEMA)


@pytest.mark.parametrize("case", EXAMPLE_CASES)
def test_pack_in_order_matches_example_cases(spark, case):
    weights, max_bins, limit, expected = EXAMPLE_CASES[case]
    packed_df = packing.pack_in_order(
        create_items_df(spark, {"s": weights}), [], ["key"], limit, max_bins
    )
    assert collect_sorted_rows(packed_df, "key", "bin") == list(enumerate(expected))


@pytest.mark.parametrize("limit, max_bins", [(None, None), (10, None), (None, 3)])
def test_pack_heaviest_first_matches_reference_for_hot_and_small_scopes(
    spark, either_plan, limit, max_bins
):
    weights_by_scope = generate_random_scopes({"hot": 90, None: 30, "small": 3})
    packed_df = packing.pack_heaviest_first(
        create_items_df(spark, weights_by_scope), ["scope"], "key", limit, max_bins
    )
    expected = set()
    for scope, weights in weights_by_scope.items():
        keys = sorted(range(len(weights)), key=lambda key: (-weights[key], key))
        bins, _ = plain.pack([weights[key] for key in keys], limit, max_bins)
        expected |= {
            (scope, key, weights[key], bin_id) for key, bin_id in zip(keys, bins)
        }
    rows = collect_sorted_rows(packed_df)
    assert len(rows) == len(expected) and set(rows) == expected


@pytest.mark.parametrize("limit, max_bins", [(10, None), (None, 3)])
def test_pack_in_order_matches_reference_for_hot_and_small_scopes(
    spark, either_plan, limit, max_bins
):
    weights_by_scope = generate_random_scopes({"hot": 15, None: 6, "small": 3})
    packed_df = packing.pack_in_order(
        create_items_df(spark, weights_by_scope), ["scope"], ["key"], limit, max_bins
    )
    rows = collect_sorted_rows(packed_df, "scope", "key", "bin")
    for scope, weights in weights_by_scope.items():
        assert [row[2] for row in rows if row[0] == scope] == plain.pack(
            weights, limit, max_bins
        )[0]


def test_full_bins_are_pruned_between_chunks(spark, monkeypatch):
    weights = [10, 6, *[9] * 16, 0, 11, 4, 0, 9, 4]
    carried_bins = []
    original_place_each = packing._place_each

    def spy_place_each(items, scope, order, loads):
        carried_bins.append(
            loads and [bin_id for (bin_id,) in collect_sorted_rows(loads, "bin")]
        )
        return original_place_each(items, scope, order, loads)

    monkeypatch.setattr(packing, "_place_each", spy_place_each)
    with settings(spark, {limits.MAX_GROUP_ROWS_KEY: "8"}):
        packed_df = packing.pack_in_order(
            create_items_df(spark, {"s": weights}), ["scope"], ["key"], 10
        )
    assert collect_sorted_rows(packed_df, "key", "bin") == list(
        enumerate(plain.pack(weights, 10)[0])
    )
    assert carried_bins[-2:] == [[0, 1, 7], [0, 1, 15]]


@pytest.mark.parametrize("sizes", [range(120), [40, 60], [0, 1, 2]])
def test_approximate_packing_respects_capacity_with_few_extra_bins(spark, sizes):
    weights = random.Random(8).choices(sizes, k=3000)
    packed_pdf = packing.pack_approximately(
        create_items_df(spark, {"s": weights}), "key", 100
    ).toPandas()
    bin_stats = packed_pdf.groupby("bin")["weight"].agg(["sum", "count"])
    assert sorted(packed_pdf["key"]) == list(range(3000))
    assert ((bin_stats["sum"] <= 100) | (bin_stats["count"] == 1)).all()
    assert (
        len(bin_stats)
        <= 1.05 * len(set(plain.pack(sorted(weights, reverse=True), 100)[0])) + 1
    )


def test_lanes_are_packed_independently_with_contiguous_bin_ids(spark, either_plan):
    items_df = create_items_df(
        spark, {"hot": [6, 5, 4, 11, 12, 13, 1, 9, 1, 0], "small": [11, 1]}
    )
    packed_df = packing.pack_in_lanes(
        items_df, ["scope"], ["key"], capacity=10, lane_size=3
    )
    assert [
        row[2] for row in collect_sorted_rows(packed_df, "scope", "key", "bin")
    ] == [
        *[0, 1, 0, 2, 3, 4, 5, 5, 6, 7],
        *[1, 0],
    ]


def test_assign_to_lightest_bin_accounts_for_existing_loads(spark, either_plan):
    weights = sorted(generate_random_scopes({"s": 40})["s"], reverse=True)
    existing_df = create_df(spark, [(0, 20), (0, 11), (2, 5)], "bin int, weight long")
    assigned_df = packing.assign_to_lightest_bin(
        create_items_df(spark, {"s": weights}), "key", 4, existing_df
    )
    expected, _ = plain.pack(weights, -1, 4, loads=[31, 0, 5, 0])
    assert collect_sorted_rows(assigned_df, "key", "bin") == list(enumerate(expected))


def test_summary_includes_empty_first_bin(spark):
    items_df = create_items_df(spark, {"big": [12], "mixed": [2, 7, 5]})
    packed_df = packing.pack_heaviest_first(items_df, ["scope"], "key", 9)
    assert collect_sorted_rows(packing.summarize_bins(packed_df, ["scope"], "key")) == [
        ("big", 0, 0, 0, [], 2),
        ("big", 1, 12, 1, [0], 2),
        ("mixed", 0, 9, 2, [1, 0], 2),
        ("mixed", 1, 5, 1, [2], 2),
    ]


def test_invalid_items_are_rejected_with_reason(spark):
    accepted_df, rejected_df = packing.validate_items(
        create_items_df(spark, {"s": [0, None, -1], None: [1]}), ["scope"]
    )
    assert collect_sorted_rows(accepted_df) == [("s", 0, 0)]
    assert collect_sorted_rows(rejected_df, "reason") == [
        ("negative weight",),
        ("no scope",),
        ("no weight",),
    ]


@pytest.mark.parametrize("weight", [None, -1])
def test_packing_raises_on_null_or_negative_weight(spark, weight):
    with pytest.raises(PythonException, match="null or negative"):
        packing.pack_heaviest_first(
            create_items_df(spark, {"s": [1, weight]}), ["scope"], "key"
        ).collect()


def test_packing_raises_on_max_bins_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        packing.pack_heaviest_first(
            create_items_df(spark, {"s": [1]}), ["scope"], "key", max_bins=0
        )


def test_find_min_capacity_matches_reference(spark):
    rng = random.Random(6)
    weights_by_scope = {
        f"{n:03}": [
            rng.randrange(rng.choice([1, 4, 1000])) for _ in range(rng.randint(1, 40))
        ]
        for n in range(300)
    }
    capacities_df = capacity.find_min_capacity(
        create_items_df(spark, weights_by_scope), "scope", 4
    )
    assert collect_sorted_rows(capacities_df) == [
        (scope, *plain.minimize_bin_capacity(weights_by_scope[scope], 4))
        for scope in weights_by_scope
    ]


def test_tightest_capacity_report_matches_reference(spark, either_dir):
    weights_by_scope = (
        run_sql(QUEUED_ITEMS, either_dir).to_pandas().groupby("scope")["weight"]
    )
    expected = [
        (scope, *plain.minimize_bin_capacity(weights.tolist(), 16))
        for scope, weights in weights_by_scope
    ]
    assert collect_sorted_rows(reports.tightest_capacity(spark, either_dir)) == expected


def test_splits_only_groups_exceeding_average_worker_load(spark, either_plan):
    items_df = create_items_df(spark, {"hot": [5] * 6, "small": [4, 3, 3]})
    sliced_df = capacity.split_heavy_groups(items_df, "scope", "key", n_workers=4)
    slice_weights_df = sliced_df.groupBy("scope", "slice", "n_slices").agg(
        F.sum("weight")
    )
    assert collect_sorted_rows(slice_weights_df) == [
        *(("hot", slice_id, 3, 10) for slice_id in range(3)),
        ("small", 0, 1, 10),
    ]
