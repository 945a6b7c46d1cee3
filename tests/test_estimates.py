from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import array, array_compact, col, when

from evenshelf.operators import sketches
from evenshelf.queries import meters, packing, terms, terms_sql
from evenshelf.queries.shared_sql import QUEUED_ITEMS
from tests.support import run_sql, collect_sorted_rows


def query_as_dict(sql, data_dir):
    return dict(zip(*run_sql(sql, data_dir).select([0, 1]).to_pydict().values()))


def assert_frequency_estimates(estimates, counts, must, may, error):
    assert {value for value, count in counts.items() if count >= must} <= set(estimates)
    for value, estimate in estimates.items():
        assert counts[value] >= may
        assert abs(estimate - counts[value]) <= error


@pytest.mark.parametrize("max_error", [0.02, 0.000001])
def test_finds_frequent_values_when_cardinality_exceeds_sketch_size(spark, max_error):
    row_id = col("id")
    rare = [row_id * 8 + offset for offset in range(1, 7)]
    common = [when(row_id % 3 == 0, -3), when(row_id % 20 == 0, -20)]
    values = array_compact(array(*rare, *common))
    frequent_df = sketches.find_frequent_values(
        spark.range(0, 30_000, 1, 8), values, 0.1, max_error
    )
    assert collect_sorted_rows(frequent_df) == [
        (-3, pytest.approx(10_000, abs=max_error * 30_000))
    ]


def test_empty_input_has_no_hot_keys(spark):
    assert sketches.find_hot_keys(spark.range(0), "id", 0.02, 0.001).isEmpty()


def test_approx_heavy_transformers_within_error_bounds(spark, either_dir):
    counts = query_as_dict(
        "SELECT transformer_id, count(*) FROM meter_readings GROUP BY 1", either_dir
    )
    counts.pop(None, None)
    n = sum(counts.values())
    estimates = dict(
        collect_sorted_rows(meters.approx_heavy_transformers(spark, either_dir))
    )
    assert_frequency_estimates(
        estimates, counts, must=0.02 * n, may=0.01 * n, error=0.005 * n
    )


def test_approx_common_terms_within_error_bounds(spark, either_dir):
    n = run_sql("SELECT entry_id FROM shelf_texts", either_dir).num_rows
    estimates = dict(collect_sorted_rows(terms.approx_common_terms(spark, either_dir)))
    counts = query_as_dict(terms_sql.VOCABULARY, either_dir)
    assert_frequency_estimates(
        estimates, counts, must=0.1 * n, may=0.08 * n, error=0.01 * n
    )


def test_approx_shelf_vocabulary_within_error_bounds(spark, either_dir):
    exact_columns = (
        run_sql(terms_sql.SHELF_VOCABULARY_SIZES, either_dir).to_pydict().values()
    )
    assert collect_sorted_rows(terms.approx_shelf_vocabulary(spark, either_dir)) == [
        (shelf, n_terms, pytest.approx(size, rel=0.1))
        for shelf, n_terms, size in sorted(zip(*exact_columns))
    ]


def test_approx_weight_quantiles_within_error_bounds(spark, either_dir):
    weights_by_scope = (
        run_sql(QUEUED_ITEMS, either_dir)
        .to_pandas()
        .groupby("scope")["weight"]
        .apply(sorted)
    )
    quantile_rows = collect_sorted_rows(
        packing.approx_weight_quantiles(spark, either_dir)
    )
    assert [row[:3] for row in quantile_rows] == [
        (scope, len(w), w[-1]) for scope, w in weights_by_scope.items()
    ]
    for scope, n, _, *estimates in quantile_rows:
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = bisect_left(weights_by_scope[scope], estimate) + 1
            max_rank = bisect_right(weights_by_scope[scope], estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.005 * n + 1) <= quantile * n <= max_rank + (0.005 * n + 1)
            )
