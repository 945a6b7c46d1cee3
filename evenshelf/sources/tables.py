"""Read input tables, each stored as ``NAME.parquet`` in one directory, and write plain Parquet."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from evenshelf.session import run_concurrently
from evenshelf.sources import files

SCHEMAS = {
    "wiki_pages": "url string, fetched_at timestamp, html string",
    "mirror_listing": "url string, checked_at timestamp, http_status int, n_bytes long",
    "book_files": "url string, raw_bytes binary, modified_at timestamp",
    "manifest_lines": "line_id long, file_name string, line_text string",
    "id_list_lines": "line_id long, file_name string, line_text string",
    "shelf_texts": (
        "entry_id long, shelf_url string, pos int, book_id long, title string, body string, "
        "loaded_at timestamp"
    ),
    "text_changes": (
        "change_id long, entry_id long, changed_at timestamp, change_kind string, "
        "shelf_url string, pos int, book_id long, title string, body string"
    ),
    "search_queries": "query_id long, query_text string",
    "text_rules": "rule_kind string, rule_text string",
    "weighted_items": "item_id long, queue_name string, queued_at timestamp, weight long",
    "shelf_timings": (
        "timing_id long, run_id long, layout string, slot int, shelf_url string, n_books long, "
        "n_bytes long, started_at timestamp, millis long"
    ),
    "meter_readings": (
        "meter_id long, transformer_id long, read_at timestamp, received_at timestamp, wh long, "
        "temp_c int"
    ),
}

_SMALL_TABLE_BYTES_PER_CORE = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for expensive per-row work such as tokenization, repartitioning it if small."""
    return repartition_if_small(
        read_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table with too few row groups to use every core. Large tables are unchanged."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if files.is_smaller_than(spark, path, n_cores * _SMALL_TABLE_BYTES_PER_CORE):
        return df.repartition(n_cores, df.columns[0])
    return df


def read_existing(spark: SparkSession, schema: str, paths: Iterable[str]) -> DataFrame:
    """Read the Parquet paths that exist, returning an empty DataFrame if there are none."""
    # Without this option, Spark rejects partition directories under more than one root.
    reader = spark.read.schema(schema).option("ignoreInvalidPartitionPaths", True)
    return reader.parquet(*(path for path in paths if files.exists(spark, path)))


def save(df: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it. Fail if the path exists."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """``save`` several tables concurrently, each under its own name in ``output_dir``."""
    spark = next(iter(tables.values())).sparkSession
    jobs = [
        lambda name=name: save(tables[name], f"{output_dir}/{name}") for name in tables
    ]
    return dict(zip(tables, run_concurrently(spark, *jobs)))
