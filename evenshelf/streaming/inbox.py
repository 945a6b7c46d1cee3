"""File stream sources and helpers for replaying a stored table through a streaming job."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from evenshelf.functions.lines import escape_to_single_line
from evenshelf.scratch import new_scratch_path
from evenshelf.sources import files
from evenshelf.streaming.jobs import StreamJob

MAX_BYTES_PER_TRIGGER = 64 << 30
NUM_REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    batch_bytes: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, oldest file first."""
    return _build_stream_reader(spark, batch_bytes).schema(schema).parquet(input_dir)


def read_line_stream(
    spark: SparkSession, input_dir: str, batch_bytes: int | None = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream text files from a directory as rows of ``file_name`` and ``line_text``."""
    lines_df = _build_stream_reader(spark, batch_bytes).text(input_dir)
    return lines_df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line_text")
    )


def replay(
    job: StreamJob,
    df: DataFrame,
    order_col: Column,
    n_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Backfill a job from a table, in batches of ascending numeric ``order_col``.

    Rows are replayed unchanged. The job restarts for each batch, as it would under a scheduler, and
    processes it as a single micro-batch because the files within a batch are unordered.
    """
    batched_df = df.withColumn("delivery", _batch_index_expr(df, order_col, n_batches))
    for input_dir in _stage_batches(batched_df, "parquet"):
        job.catch_up(
            read_parquet_stream(job.spark, input_dir, df.schema, batch_bytes=None)
        )


def replay_lines(
    job: StreamJob, lines_df: DataFrame, n_batches: int = NUM_REPLAY_BATCHES
) -> None:
    """Backfill a job from a table of lines staged as text files. See ``replay``."""
    batch_index = _batch_index_expr(lines_df, col("line_id"), n_batches).alias(
        "delivery"
    )
    batched_df = lines_df.select(escape_to_single_line(col("line_text")), batch_index)
    for input_dir in _stage_batches(batched_df, "text"):
        job.catch_up(read_line_stream(job.spark, input_dir, batch_bytes=None))


def _build_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )


def _batch_index_expr(df: DataFrame, order_col: Column, n_batches: int) -> Column:
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    bounds = df.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or []
    return sum(((order_col > bound).cast("int") for bound in bounds[:-1]), lit(0))


def _stage_batches(batched_df: DataFrame, file_format: str) -> Iterator[str]:
    """Stage all batches in one write, then yield the input directory after moving each into it."""
    spark = batched_df.sparkSession
    base_dir = new_scratch_path(spark, "replay")
    batched_df.write.partitionBy("delivery").format(file_format).save(
        f"{base_dir}/waiting"
    )
    names = files.list_child_names(spark, f"{base_dir}/waiting")
    for index in sorted(
        int(name.split("=")[1]) for name in names if name.startswith("delivery=")
    ):
        files.move(
            spark, f"{base_dir}/waiting/delivery={index}", f"{base_dir}/inbox/{index}"
        )
        yield f"{base_dir}/inbox"
