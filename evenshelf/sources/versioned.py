"""Versioned Parquet tables for jobs that must be safe to interrupt and retry.

Each version is a directory of named Parquet tables. It becomes visible only once its commit marker
exists, so commits are atomic and incomplete writes are ignored. Nothing is overwritten or deleted.
Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from evenshelf.session import run_concurrently
from evenshelf.sources import files
from evenshelf.sources.tables import read_existing

_COMMIT_MARKER = "_COMMITTED"
_ATTEMPT_DIR_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]+")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and, unless it is append-only, how to merge rows across versions.

    ``fold`` is the merge function, such as the latest row per key or the sum per key. Its input
    has a ``version`` column and may include its own earlier output, which it must handle.
    """

    schema: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None


@dataclass(frozen=True)
class VersionedTables:
    """Named tables in one directory that are committed together atomically.

    A commit writes only new rows. Every ``snapshot_every`` versions, tables with a ``fold`` are
    written as full snapshots, which bounds the number of versions a read has to merge.
    """

    spark: SparkSession
    folder: str
    tables: Mapping[str, TableSpec]
    snapshot_every: int = 32

    def versions(self) -> dict[int, str]:
        """Map each committed version to its directory, in ascending order."""
        return dict(sorted(self._newest_first()))

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return next((version + 1 for version, _ in self._newest_first()), 0)

    def is_committed(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return files.any_match(
            self.spark, self.folder, f"v{version:09d}-*/{_COMMIT_MARKER}"
        )

    def commit(self, version: int, **updates: DataFrame) -> None:
        """Atomically add rows to the given tables. ``version`` must not be committed yet."""
        if self.is_committed(version):
            raise ValueError(f"version {version} of {self.folder} is already committed")
        dfs = {name: self._stamp(name, updates[name], version) for name in updates}
        if version and version % self.snapshot_every == 0:
            for name, spec in self.tables.items():
                if spec.fold:
                    existing_df = self.read_unfolded(name)
                    combined_df = (
                        existing_df.unionByName(dfs[name])
                        if name in dfs
                        else existing_df
                    )
                    dfs[name] = self._stamp(name, spec.fold(combined_df), version)
        attempt_dir = f"{self.folder}/v{version:09d}-{uuid.uuid4().hex[:8]}"
        writes = (partial(self._write, name, dfs[name], attempt_dir) for name in dfs)
        run_concurrently(self.spark, *writes)
        files.touch(self.spark, f"{attempt_dir}/{_COMMIT_MARKER}")

    def read(self, name: str) -> DataFrame:
        """Read the current state of a table."""
        df = self.read_unfolded(name)
        spec = self.tables[name]
        merged_df = spec.fold(df) if spec.fold else df
        return merged_df.select(*StructType.fromDDL(spec.schema).names)

    def read_unfolded(
        self, name: str, versions: Mapping[int, str] | None = None
    ) -> DataFrame:
        """Read a table's unmerged rows, as of now or as of an earlier ``versions`` listing.

        Each row includes the ``version`` that wrote it.
        """
        spec, paths = self.tables[name], []
        commits = (
            self._newest_first() if versions is None else reversed(versions.items())
        )
        for version, path in commits:
            paths.append(f"{path}/{name}")
            if spec.fold and version % self.snapshot_every == 0:
                break
        return read_existing(self.spark, f"{spec.schema}, version long", paths)

    def _newest_first(self) -> Iterator[tuple[int, str]]:
        for name in reversed(files.list_child_names(self.spark, self.folder)):
            path = f"{self.folder}/{name}"
            match = _ATTEMPT_DIR_PATTERN.fullmatch(name)
            if match and files.exists(self.spark, f"{path}/{_COMMIT_MARKER}"):
                yield int(match[1]), path

    def _write(self, name: str, df: DataFrame, attempt_dir: str) -> None:
        df.write.parquet(
            f"{attempt_dir}/{name}", partitionBy=self.tables[name].partition_by
        )

    def _stamp(self, name: str, df: DataFrame, version: int) -> DataFrame:
        conformed_df = df.to(StructType.fromDDL(self.tables[name].schema))
        return conformed_df.withColumn("version", lit(version).cast("long"))
