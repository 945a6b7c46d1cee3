import random
import zlib
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, when, xxhash64

from evenshelf import limits
from evenshelf.operators import combine, keyed, skew
from evenshelf.queries.shelves import combine_shelf_texts
from tests.support import (
    create_df,
    get_executed_plan,
    run_sql,
    settings,
    collect_sorted_rows,
)


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000 + 1)
    return spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_table_is_broadcast_only_within_size_limit(spark, hot_rows, null_safe):
    def get_join_plan():
        counts_df = hot_rows.groupBy("key").count()
        if null_safe:
            return get_executed_plan(
                skew.attach(hot_rows, counts_df, ["key"]).groupBy("key").max()
            )
        return get_executed_plan(
            hot_rows.join(skew.prepare_lookup_table(counts_df), "key")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    low_thresholds_conf = {
        limits.MAX_BROADCAST_BYTES_KEY: "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_thresholds_conf):
        plan = get_join_plan()
    assert "Broadcast" not in plan and "skew=true" in plan


@pytest.mark.parametrize("limit, n_common", [(0, 0), (100, 1), (16_000, 1000)])
def test_most_frequent_keys_are_broadcast_up_to_size_limit(
    spark, hot_rows, limit, n_common
):
    counts_df = hot_rows.groupBy("key").count().where("key != 7")
    with settings(spark, {limits.MAX_BROADCAST_BYTES_KEY: str(limit)}):
        lookup = skew.TieredLookup.of(counts_df, ["key"], "count")
    assert lookup.common.count() == n_common
    assert lookup.common.where("key = 0").count() == min(n_common, 1)
    assert collect_sorted_rows(lookup.attach(hot_rows)) == collect_sorted_rows(
        hot_rows.join(counts_df, "key", "left")
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, hot_rows):
    lookup_df = spark.range(900).select(
        col("id").alias("key"), F.hex("id").alias("wide")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = skew.salted_join(hot_rows, lookup_df, "key", rows_per_task=100)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            hot_rows.join(lookup_df, "key", "left")
        )
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count("wide").alias("load")
        )
        assert max(collect_sorted_rows(partition_counts_df, "load"))[0] < 60_000 / 6


def test_size_estimate_includes_nested_values(spark):
    df = spark.sql(
        "SELECT map('k', array(named_struct('text', repeat('x', 5000)))) AS nested"
    )
    assert 5000 < df.agg(skew.estimate_table_bytes(df)).first()[0] < 5200


def test_straggler_groups_are_split_even_below_row_limit(spark, hot_rows):
    with settings(spark, {limits.MAX_GROUP_ROWS_KEY: "30000"}):
        assert (
            skew.split_skewed_groups(hot_rows, ["key"], stragglers=False).heavy is None
        )
        light_df, heavy_df, _ = skew.split_skewed_groups(hot_rows, ["key"])
    assert collect_sorted_rows(heavy_df.groupBy("key").count()) == [(0, 20_000)]
    assert light_df.count() == 40_000


@pytest.mark.parametrize("keys", [["key"], []])
def test_offsets_equal_exclusive_prefix_sums(spark, either_plan, keys):
    rng = random.Random(8)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n}"]), n, rng.randrange(9))
        for n in range(120)
    ]
    df = create_df(spark, rows, "key string, place int, amount long")
    offsets_df = skew.with_offset(df, keys, [desc("place")], "offset", col("amount"))
    assert collect_sorted_rows(offsets_df, "place", "offset") == [
        (
            position,
            sum(
                amount
                for other_key, _, amount in rows[position + 1 :]
                if other_key == key or not keys
            ),
        )
        for key, position, _ in rows
    ]


def test_filter_by_keys_does_not_duplicate_rows(spark):
    df = create_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, value int"
    )
    keys_df = create_df(spark, [("a",), ("a",), ("z",), (None,)], "key string")
    assert collect_sorted_rows(keyed.filter_by_keys(df, keys_df)) == [
        ("a", 1),
        ("a", 2),
    ]


def test_lookup_returns_first_value_and_defaults_only_for_missing_keys(spark):
    lookup_df = create_df(
        spark,
        [(1, 9, "late"), (1, 2, "first"), (2, 0, None)],
        "key int, at int, v string",
    )
    keys_df = create_df(spark, [(1,), (1,), (2,), (3,)], "key int")
    result_df = keyed.lookup_or_default(keys_df, lookup_df, "v", ["at"], "?")
    assert collect_sorted_rows(result_df) == [
        (1, "first", True),
        (2, None, True),
        (3, "?", False),
    ]


def test_to_maps_splits_only_oversized_maps(spark):
    rows = [
        ("small", 1, 0, "old"),
        ("small", 1, 5, None),
        *(("hot", n, 0, "t") for n in range(6000)),
    ]
    df = create_df(spark, rows, "scope string, key int, at int, title string")
    with settings(spark, {limits.MAX_GROUP_ROWS_KEY: "4"}):
        assert keyed.to_maps(df, ["scope"], "key", "title", ["at"]).count() == 2
    parts_df = keyed.to_maps(df, ["scope"], "key", "title", ["at"], part_entries=1200)
    *hot_parts, small_part = parts_df.sort("scope").collect()
    merged_maps = dict(keyed.merge_map_parts(parts_df, ["scope"]).collect())
    assert merged_maps == {"hot": dict.fromkeys(range(6000), "t"), "small": {1: None}}
    assert tuple(small_part) == ("small", 1, 0, {1: None})
    assert len(hot_parts) == 5 and {part.map_size for part in hot_parts} == {6000}
    assert sorted(key for part in hot_parts for key in part.entries) == list(
        range(6000)
    )


def test_text_parts_reassemble_with_matching_checksum(spark, either_plan):
    bodies = ["", "é" * 40, None, "", *(f"book {n} " * (n % 5) for n in range(30))]
    rows = [("hot", -key, key, body) for key, body in enumerate(bodies)] + [
        ("bare", 99, 0, None)
    ]
    texts_df = create_df(spark, rows, "shelf string, key int, pos int, body string")
    parts_df = combine.combine_texts(
        texts_df, "shelf", "key", "body", ["pos"], part_bytes=50
    )
    expected_text = " ".join(body for body in bodies if body is not None)

    offsets, sizes, texts = zip(
        *collect_sorted_rows(
            parts_df.where("shelf = 'hot'"), "byte_offset", "n_bytes", "text"
        )
    )
    assert "".join(texts) == expected_text and len(texts) > 5
    assert collect_sorted_rows(combine.merge_text_parts(parts_df, "shelf")) == [
        ("bare", ""),
        ("hot", expected_text),
    ]
    assert list(offsets) == [0, *accumulate(sizes[:-1])]
    assert collect_sorted_rows(combine.summarize_combined_texts(parts_df, "shelf")) == [
        ("bare", 0, 0, 0),
        (
            "hot",
            len(bodies) - 1,
            len(expected_text.encode()),
            zlib.crc32(expected_text.encode()),
        ),
    ]


def test_combined_texts_report_matches_reference(spark, either_dir):
    reference_sql = """
        SELECT shelf_url, count(body), coalesce(string_agg(body, ' ' ORDER BY pos, entry_id), '')
        FROM shelf_texts GROUP BY shelf_url"""
    expected = [
        (shelf_url, n_texts, len(text.encode()), zlib.crc32(text.encode()))
        for shelf_url, n_texts, text in zip(
            *run_sql(reference_sql, either_dir).to_pydict().values()
        )
    ]
    assert collect_sorted_rows(combine_shelf_texts(spark, either_dir)) == sorted(
        expected
    )
