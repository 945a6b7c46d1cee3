"""Streaming jobs that update catalogue statistics from manifests and mirror probes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from evenshelf.operators.catalog import HTTP_OK, latest_probes
from evenshelf.operators.keyed import get_latest_by_timestamp
from evenshelf.operators.manifest import parse_manifest, shelf_sizes
from evenshelf.sources.tables import SCHEMAS
from evenshelf.sources.versioned import TableSpec
from evenshelf.streaming.jobs import StreamJob


class ShelfWeightsJob(StreamJob):
    """Maintain n_lines, n_books and n_bytes per shelf from a stream of manifest lines."""

    TABLES = {
        "weights": TableSpec(
            "shelf_url string, n_lines long, n_books long, n_bytes long",
            lambda df: get_latest_by_timestamp(df, ["shelf_url"], "version"),
        )
    }

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        manifest_df, malformed_df = parse_manifest(stream)
        upserts = self._commit_each_batch(
            shelf_sizes(manifest_df), lambda df: {"weights": df}
        )
        return {
            "weights": upserts,
            "quarantine": self._append(malformed_df, "quarantine"),
        }

    def result(self) -> DataFrame:
        return self.tables.read("weights")

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined as malformed."""
        return self._appended(
            "quarantine", "file_name string, line_text string, reason string"
        )


class MirrorStateJob(StreamJob):
    """Maintain the latest probe and an ``is_present`` flag per URL from a stream of probes."""

    TABLES = {"probes": TableSpec(SCHEMAS["mirror_listing"], latest_probes)}

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        upserts = self._commit_each_batch(
            stream, lambda df: {"probes": latest_probes(df)}
        )
        return {"probes": upserts}

    def result(self) -> DataFrame:
        is_present = col("http_status").eqNullSafe(HTTP_OK)
        return self.tables.read("probes").withColumn("is_present", is_present)
