import tempfile
from types import SimpleNamespace

import pytest

from evenshelf import scratch
from evenshelf.session import run_concurrently


def test_scratch_paths_are_unique_and_under_shared_directory(spark):
    shared_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY, tempfile.gettempdir())
    first_path = scratch.new_scratch_path(spark, "x")
    second_path = scratch.new_scratch_path(spark, "x")
    assert (
        shared_dir in first_path and shared_dir in spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    # Stub a Spark session on a YARN cluster.
    stub_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=stub_context, conf={}), "x"
        )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
