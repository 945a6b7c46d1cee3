"""Size thresholds for choosing between small-data and large-data execution plans.

These never affect results. All are read from the session config, so they can be tuned per cluster.
"""

from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES_KEY = "spark.evenshelf.maxBroadcastBytes"
MAX_GROUP_ROWS_KEY = "spark.evenshelf.maxGroupRows"
MAX_TASK_ROWS_KEY = "spark.evenshelf.maxTaskRows"
MAX_SORT_BYTES_KEY = "spark.evenshelf.maxSortBytes"


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(64 << 20)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in a single task. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "2000000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the soft limit on rows a task explodes and sorts or counts. More rows add tasks."""
    return int(spark.conf.get(MAX_TASK_ROWS_KEY, "1000000"))


def max_sort_bytes(spark: SparkSession) -> int:
    """Return the soft limit on bytes in a task's sort or hash table. Wider rows add tasks."""
    return int(spark.conf.get(MAX_SORT_BYTES_KEY, str(64 << 20)))
