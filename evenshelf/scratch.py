"""Intermediate results, written to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return a DataFrame that reads the checkpoint."""
    _get_session_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_measuring(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Return the checkpointed ``rows``, followed by ``aggregates`` computed in the same job."""
    return materialize_with_metrics_using(materialize, rows, *aggregates)


def materialize_with_metrics_using(
    materialize_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    *aggregates: Column,
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Like ``materialize_measuring``, but store the rows with ``materialize_fn``."""
    observation = Observation()
    metrics = {f"measure_{i}": aggregate for i, aggregate in enumerate(aggregates)}
    materialized = materialize_fn(
        rows.observe(observation, *(metrics[name].alias(name) for name in metrics))
    )
    values = observation.get
    return materialized, *(values[name] for name in metrics)


def store_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize wide rows as Parquet, for compression and column pruning."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_session_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _get_session_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or _get_local_dir(spark)
        )
    return sc.getCheckpointDir()


def _get_local_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="evenshelf-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
