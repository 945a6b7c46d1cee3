"""A resumable indexing job that commits shelves in batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from evenshelf.operators.layout import assign_bins_by_bucket
from evenshelf.operators.manifest import shelf_sizes
from evenshelf.operators.skew import prepare_lookup_table
from evenshelf.plans.indexing import Indexer
from evenshelf.plans.loading import numbered_entries
from evenshelf.scratch import materialize, materialize_measuring
from evenshelf.sources.index_store import SavedIndex
from evenshelf.sources.line_files import read_manifest


class ResumableIndex:
    """A book index in ``folder`` that can be built over multiple runs.

    The first run splits the manifest's shelves into balanced batches and saves that plan as version
    0. Each completed batch is committed with its batch number as the version. Readers of ``saved``
    see only complete shelves, and later runs do not reload text for committed batches.
    """

    def __init__(self, indexer: Indexer, folder: str) -> None:
        self._indexer = indexer
        self.saved = SavedIndex(indexer.spark, folder)
        self.tables = self.saved.tables

    def build(
        self, manifest_folder: str, n_batches: int = 8, stop_after: int | None = None
    ) -> int:
        """Index the pending batches, up to ``stop_after`` if given. Returns the number remaining.

        The manifest and ``n_batches`` are used only on the first run. The stop words must not
        change between runs.
        """
        if not self.tables.versions():
            self._plan(manifest_folder, n_batches)
        saved_stop_words = self.tables.read("settings").first().stop_words
        if set(saved_stop_words) != set(self._indexer.rules.stop_words):
            raise ValueError(f"{self.saved.folder} was begun with other stop words")
        batches = (
            self.tables.read("planned_shelves").select("batch").distinct().collect()
        )
        pending = sorted({row.batch for row in batches} - set(self.tables.versions()))
        batches_to_run = pending[:stop_after]
        if batches_to_run:
            attempt = (self.shelves().agg(F.max("attempt")).first()[0] or 0) + 1
            for batch in batches_to_run:
                self._index_batch(batch, attempt)
        return len(pending) - len(batches_to_run)

    def shelves(self) -> DataFrame:
        """Return the completed shelves, each with the 1-based ``attempt`` that committed it."""
        return self.tables.read("shelves").select("shelf_url", "attempt")

    def _plan(self, manifest_folder: str, n_batches: int) -> None:
        manifest, malformed = read_manifest(self._indexer.spark, manifest_folder)
        manifest = materialize(manifest)
        sizes = materialize(
            shelf_sizes(manifest).withColumn("weight", col("n_books") + 1)
        )
        assigned = assign_bins_by_bucket(sizes, "shelf_url", n_batches, spread=True)
        shelves, batches = materialize_measuring(
            assigned.withColumn("batch", col("bin") + 1), collect_set("batch")
        )
        entries = numbered_entries(manifest).join(
            prepare_lookup_table(shelves), "shelf_url"
        )
        self.saved.create(
            self._indexer.rules.stop_words,
            len(batches),
            planned_shelves=shelves,
            planned_entries=entries.sortWithinPartitions("batch"),
            quarantine=malformed,
        )

    def _index_batch(self, batch: int, attempt: int) -> None:
        shelves = self.tables.read("planned_shelves").where(col("batch") == batch)
        entries = self.tables.read("planned_entries").where(col("batch") == batch)
        plan = self._indexer.lay_out(entries, shelves, "pack")
        bags = self._indexer.load_bags(plan)
        completed_shelves = plan.shelves.withColumn("attempt", lit(attempt))
        self.saved.commit(
            batch, **self._indexer.book_tables(bags), shelves=completed_shelves
        )
