"""Incrementally update stored texts and a saved index from a change feed.

Both track the last change applied to each entry, so updates are idempotent: a feed can be replayed
or applied in batches in any order, and a stale put never restores a deleted entry.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from evenshelf.functions.numbers import total
from evenshelf.operators import tfidf
from evenshelf.operators.changes import (
    is_put,
    validate_changes,
    get_unapplied_changes,
    winning_changes,
)
from evenshelf.operators.skew import prepare_lookup_table
from evenshelf.plans.indexing import (
    repartition_by_shelf_bucket,
    stored_bags,
    build_text_tables,
)
from evenshelf.scratch import materialize, materialize_measuring
from evenshelf.session import run_concurrently
from evenshelf.sources import files
from evenshelf.sources.index_store import SavedIndex
from evenshelf.sources.tables import SCHEMAS
from evenshelf.sources.versioned import TableSpec, VersionedTables

_ENTRY_SCHEMA = "entry_id long, shelf_url string, pos int, book_id long, title string"


class TextStore:
    """A versioned table of shelf texts. A merge writes only the changes, never the whole table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        table_specs = {
            "loaded": TableSpec(f"{_ENTRY_SCHEMA}, body string"),
            "changes": TableSpec(SCHEMAS["text_changes"], winning_changes),
            "quarantine": TableSpec(f"{SCHEMAS['text_changes']}, reason string"),
        }
        self.tables = VersionedTables(spark, folder, table_specs)

    def create(self, texts: DataFrame) -> None:
        """Write the initial load of entries."""
        self.tables.commit(0, loaded=texts)

    def merge(self, changes: DataFrame) -> bool:
        """Apply valid changes and quarantine invalid ones. Return whether any change was new."""
        valid, invalid = validate_changes(changes)
        unapplied, n_unapplied = _materialize_unapplied_changes(
            valid, self.tables.read_unfolded("changes")
        )
        new_invalid = invalid.join(
            self.tables.read("quarantine"), "change_id", "left_anti"
        )
        if not n_unapplied and new_invalid.isEmpty():
            return False
        self.tables.commit(
            self.tables.next_version(),
            changes=unapplied,
            quarantine=new_invalid.distinct(),
        )
        return True

    def read(self) -> DataFrame:
        """Return the current entries.

        ``origin`` marks each entry as kept, updated or inserted since the initial load.
        """
        initial_load = self.tables.read("loaded")
        changed_ids = prepare_lookup_table(
            self.tables.read_unfolded("changes").select("entry_id").distinct()
        )
        unchanged = initial_load.join(changed_ids, "entry_id", "left_anti").withColumn(
            "origin", lit("kept")
        )
        replaced = initial_load.join(changed_ids, "entry_id", "left_semi").select(
            "entry_id", lit("updated").alias("origin")
        )
        upserts = (
            self.tables.read("changes").where(is_put()).select(*initial_load.columns)
        )
        upserts_with_origin = upserts.join(replaced, "entry_id", "left").fillna(
            "inserted", "origin"
        )
        return unchanged.unionByName(upserts_with_origin)


def refresh_index(index: SavedIndex, changes: DataFrame) -> bool:
    """Reindex the shelves affected by a change feed. Return whether any change was applied.

    Terms in new texts are counted using the index's stop words, and existing texts are not reread.
    Only the document buckets of the affected shelves are read. For a full index, shelf-level TF-IDF
    is then recomputed across all shelves from their stored term counts.
    """
    snapshot = index.as_of_now()
    stop_words = snapshot.stop_words()
    unapplied, n_unapplied = _materialize_unapplied_changes(
        validate_changes(changes).accepted, snapshot.applied_changes()
    )
    if not n_unapplied:
        return False

    changed_ids = prepare_lookup_table(unapplied.select("entry_id"))
    upserts = unapplied.where(is_put())
    previous_shelves = (
        snapshot.directory()
        .join(changed_ids, "entry_id", "left_semi")
        .select("shelf_url")
    )
    affected_shelves = prepare_lookup_table(
        previous_shelves.union(upserts.select("shelf_url")).distinct()
    )
    old_bags = snapshot.documents_on(affected_shelves)
    new_bags, n_counts = stored_bags(
        old_bags.join(changed_ids, "entry_id", "left_anti").unionByName(
            tfidf.count_terms(upserts, "body", stop_words), allowMissingColumns=True
        )
    )
    tables = build_text_tables(new_bags, n_counts) | {
        "replaced_shelves": affected_shelves,
        "applied": unapplied,
    }
    if snapshot.has("shelf_counts"):
        tables |= _recompute_shelf_tables(
            snapshot, affected_shelves, old_bags, new_bags
        )
    index.commit(max(snapshot.pinned) + 1, **tables)
    return True


def compact_index(index: SavedIndex, output: str) -> SavedIndex:
    """Compact the current index snapshot into a single version in the new folder ``output``.

    Counts and weights are not recomputed, and the source is not modified. The last change applied
    to each entry is also copied, so a stale feed cannot overwrite newer data after compaction.
    """
    if files.list_child_names(index.spark, output):
        raise FileExistsError(f"{output} is not empty")
    snapshot = index.as_of_now()
    compacted = SavedIndex(index.spark, output)
    stop_words = snapshot.stop_words()
    documents = snapshot.documents()
    applied = winning_changes(snapshot.applied_changes())
    # n_terms is an upper bound on a document's number of term counts and is much cheaper to scan.
    n_terms = documents.agg(total("n_terms")).first()[0]
    tables = {
        "documents": repartition_by_shelf_bucket(documents, n_terms),
        "weights": snapshot.weights(),
        "shelves": snapshot.shelves(),
        "applied": applied,
    }
    if snapshot.has("failed_loads"):
        tables["failed_loads"] = snapshot.failed_loads().join(
            applied, "entry_id", "left_anti"
        )
    if snapshot.has("shelf_counts"):
        tables["shelf_counts"] = snapshot.shelf_counts()
        tables["shelf_frequencies"] = snapshot.shelf_frequencies()
        tables["shelf_weights"] = snapshot.shelf_weights()
    compacted.create(stop_words, **tables)
    return compacted


def _recompute_shelf_tables(
    snapshot: SavedIndex,
    affected_shelves: DataFrame,
    old_bags: DataFrame,
    new_bags: DataFrame,
) -> dict[str, DataFrame]:
    """Compute the affected shelves' term counts, document frequency deltas and all shelf weights.

    Every weight depends on the shelf count and a document frequency, so none can be reused.
    """
    merge_tasks = (
        partial(tfidf.merge_bags, bags, "shelf_url") for bags in (new_bags, old_bags)
    )
    new_counts, old_counts = run_concurrently(snapshot.spark, *merge_tasks)
    frequency_deltas = materialize(
        tfidf.compute_group_frequency(new_counts, old_counts)
    )
    all_counts = (
        snapshot.shelf_counts()
        .join(affected_shelves, "shelf_url", "left_anti")
        .unionByName(new_counts)
    )
    weights = tfidf.apply_group_tf_idf(
        all_counts, snapshot.shelf_frequencies(frequency_deltas), "shelf_url"
    )
    return {
        "shelf_counts": new_counts,
        "shelf_frequencies": frequency_deltas,
        "shelf_weights": weights,
    }


def _materialize_unapplied_changes(
    changes: DataFrame, applied: DataFrame
) -> tuple[DataFrame, int]:
    return materialize_measuring(get_unapplied_changes(changes, applied), count("*"))
