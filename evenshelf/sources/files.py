"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def any_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether a glob pattern matches any path under ``folder``."""
    escaped_folder = re.sub(r"[][*?{}\\]", r"\\\g<0>", folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return bool(fs.globStatus(hadoop_path))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    children = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(child.getPath().getName() for child in children)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if ``target`` already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def is_smaller_than(spark: SparkSession, path: str, n_bytes: int) -> bool:
    """Return whether files under ``path`` total less than ``n_bytes``. Stops listing at the limit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    listing = fs.listFiles(hadoop_path, True)
    while n_bytes > 0 and listing.hasNext():
        n_bytes -= listing.next().getLen()
    return n_bytes > 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path for use in Python tasks."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri().toASCIIString()
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
