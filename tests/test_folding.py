import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from evenshelf.operators.folding import GroupAggregator, aggregate_per_group
from tests.support import settings, collect_sorted_rows


def group_of(number):
    return "hot" if number % 2 else None if number % 100 == 0 else f"g{number % 30}"


@pytest.fixture
def rows(spark):
    records = [(group_of(number), number) for number in range(3000)]
    return spark.createDataFrame(records, "name string, number long").repartition(5)


@pytest.mark.parametrize("fan_in", [2, 256])
def test_partial_aggregates_merge_in_order_at_any_tree_depth(spark, rows, fan_in):
    list_aggregator = GroupAggregator(
        summarize=lambda chunk: chunk["number"].tolist(),
        merge=lambda left, right: left + right,
        finish=lambda numbers: [numbers],
        schema="numbers array<long>",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = dict(
            collect_sorted_rows(
                aggregate_per_group(
                    rows, "name", list_aggregator, ["number"], 11, fan_in
                )
            )
        )
    names = set(map(group_of, range(3000)))
    assert actual == {
        name: [n for n in range(3000) if group_of(n) == name] for name in names
    }


def test_skewed_group_is_split_across_tasks(rows):
    task_row_counter = GroupAggregator(
        summarize=lambda chunk: {TaskContext.get().partitionId(): len(chunk)},
        merge=lambda a, b: {task: a.get(task, 0) + b.get(task, 0) for task in a | b},
        finish=lambda counts: [len(counts), sum(counts.values()), max(counts.values())],
        schema="n_tasks int, n_rows long, most_rows long",
    )
    aggregated_df = aggregate_per_group(rows, "name", task_row_counter, n_partitions=12)
    hot_stats = aggregated_df.where(col("name") == "hot").first()
    assert (
        hot_stats.n_tasks >= 6
        and hot_stats.n_rows == 1500
        and hot_stats.most_rows < 2 * 3000 / 12
    )
    assert aggregate_per_group(rows.limit(0), "name", task_row_counter).collect() == []
