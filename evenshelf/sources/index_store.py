"""Index persistence, so that searches never need to reread the source texts."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    lit,
    map_from_entries,
    size,
    struct,
)

from evenshelf.functions.numbers import total
from evenshelf.operators.keyed import in_order
from evenshelf.operators.skew import prepare_lookup_table, count_sort_tasks
from evenshelf.operators.tfidf import Vocabulary
from evenshelf.scratch import materialize
from evenshelf.sources import files
from evenshelf.sources.tables import save_tables
from evenshelf.sources.versioned import TableSpec, VersionedTables

WEIGHTS_SCHEMA = "entry_id long, term string, shelf_url string, weight double, rank int"
RECORDS_SCHEMA = (
    "entry_id long, shelf_url string, title string, weights map<string, double>"
)
SHELF_RECORDS_SCHEMA = "shelf_url string, weights map<string, double>"

_GENERATION_PREFIX = "edition-"
_ENTRY_SCHEMA = "entry_id long, shelf_url string, pos int, book_id long, title string, file_url string"


def _sum_frequency_deltas(differences: DataFrame) -> DataFrame:
    return differences.groupBy("term").agg(F.sum("df").alias("df")).where(col("df") > 0)


_TABLES = {
    "settings": TableSpec("stop_words array<string>, n_batches int"),
    "shelves": TableSpec("shelf_url string, weight double, bin int, attempt int"),
    "documents": TableSpec(
        f"{_ENTRY_SCHEMA}, outcome string, has_start boolean, has_end boolean, partition_id int, "
        "n_terms int, terms array<string>, counts array<int>, bucket long",
        partition_by="bucket",
    ),
    "directory": TableSpec("entry_id long, shelf_url string, bucket long"),
    "weights": TableSpec(WEIGHTS_SCHEMA),
    "shelf_counts": TableSpec("shelf_url string, term string, n long"),
    "shelf_frequencies": TableSpec("term string, df long", _sum_frequency_deltas),
    "shelf_weights": TableSpec(
        "shelf_url string, term string, weight double, rank int"
    ),
    "failed_loads": TableSpec(
        "entry_id long, shelf_url string, file_url string, outcome string, reason string"
    ),
    "partition_work": TableSpec(
        "partition_id int, n_docs long, n_failed long, loaded_bytes long, n_terms long, millis long"
    ),
    "quarantine": TableSpec("file_name string, line_text string, reason string"),
    "planned_shelves": TableSpec(
        "shelf_url string, n_books long, n_bytes long, batch int"
    ),
    "planned_entries": TableSpec(f"{_ENTRY_SCHEMA}, batch int"),
    "replaced_shelves": TableSpec("shelf_url string"),
    "applied": TableSpec("entry_id long, changed_at timestamp, change_id long"),
}

_BUCKETS_PER_VERSION = 10**9


class IndexNotFoundError(LookupError):
    """Raised when an index, or the requested part of it, is missing."""


class _Version(NamedTuple):
    path: str
    tables: Collection[str]


@dataclass(frozen=True)
class SavedIndex:
    """The index storage format shared by single-pass builds, batched builds and refreshes.

    Each version adds whole shelves and supersedes earlier rows of the shelves it marks as replaced.
    Documents are stored alongside the weights because a document with no terms has no weights but
    still gets a score. They include term counts, so a refresh does not reread old texts, and are
    partitioned by shelf ``bucket``. The narrow ``directory`` table maps documents to buckets.
    """

    spark: SparkSession
    folder: str
    pinned: Mapping[int, _Version] | None = None

    @property
    def tables(self) -> VersionedTables:
        return VersionedTables(self.spark, self.folder, _TABLES)

    def as_of_now(self) -> "SavedIndex":
        """Return a snapshot that lists the versions once and ignores later commits."""
        return replace(self, pinned=self._versions())

    def create(
        self, stop_words: Collection[str], n_batches: int = 0, **tables: DataFrame
    ) -> None:
        """Commit version 0. The index is complete after ``n_batches`` more commits."""
        settings = self.spark.range(0, 1, 1, 1).select(
            lit(list(stop_words)).cast("array<string>").alias("stop_words"),
            lit(n_batches).alias("n_batches"),
        )
        self.commit(0, settings=settings, **tables)

    def commit(self, version: int, **tables: DataFrame) -> None:
        """Commit a version. If given, ``documents`` should be partitioned by ``bucket``."""
        if "documents" in tables:
            versioned_bucket = (
                col("bucket").cast("long") + version * _BUCKETS_PER_VERSION
            )
            documents = tables["documents"].withColumn("bucket", versioned_bucket)
            tables |= {"documents": documents, "directory": documents}
        self.tables.commit(version, **tables)

    def has(self, table: str) -> bool:
        """Return whether any version contains ``table``."""
        return any(table in version.tables for version in self._versions().values())

    def stop_words(self) -> list[str]:
        """Return the stop words used to build the index. Fails if the index is incomplete."""
        settings = self._stored("settings").first()
        n_missing = settings.n_batches + 1 - len(self._versions())
        if n_missing > 0:
            raise IndexNotFoundError(
                f"the index in {self.folder} still lacks {n_missing} batches"
            )
        return settings.stop_words

    def documents(self) -> DataFrame:
        """Return each document with its shelf, title, term counts and any load metadata."""
        return self._current("documents")

    def directory(self) -> DataFrame:
        """Return each document's entry_id, shelf_url and bucket without scanning ``documents``."""
        return self._current("directory")

    def documents_on(self, shelves: DataFrame) -> DataFrame:
        """Return the documents on ``shelves``, reading only their bucket partitions."""
        shelf_entries = self.directory().join(shelves, "shelf_url", "left_semi")
        buckets = materialize(shelf_entries.select("bucket").distinct())
        # At most one row per partition. Dynamic partition pruning needs a filter on the small side.
        broadcast_buckets = broadcast(buckets.where(col("bucket") >= 0))
        candidates = self._stored("documents").join(
            broadcast_buckets, "bucket", "left_semi"
        )
        return self._unreplaced(candidates.join(shelves, "shelf_url", "left_semi"))

    def weights(self) -> DataFrame:
        """Return each document's retained term weights and the ``version`` that computed them."""
        return self._current("weights")

    def shelves(self) -> DataFrame:
        """Return all shelves, including empty manifest shelves, with weight and bin if packed."""
        return self._current("shelves")

    def shelf_counts(self) -> DataFrame:
        """Return all per-shelf term counts of a full index, in ``tfidf.merge_bags`` format."""
        return self._current("shelf_counts").drop("version")

    def shelf_frequencies(self, differences: DataFrame | None = None) -> DataFrame:
        """Return a full index's shelf count per term, applying any deltas in ``differences``."""
        stored_deltas = self._stored("shelf_frequencies").drop("version")
        return _sum_frequency_deltas(
            stored_deltas
            if differences is None
            else stored_deltas.unionByName(differences)
        )

    def shelf_weights(self) -> DataFrame:
        """Return each shelf's retained term weights. Every version of a full index rewrites them."""
        latest = replace(self, pinned=dict(list(self._versions().items())[-1:]))
        return latest._stored("shelf_weights").drop("version")

    def failed_loads(self) -> DataFrame:
        """Return the documents whose file failed to load, with the reason."""
        return self._stored("failed_loads").drop("version")

    def applied_changes(self) -> DataFrame:
        """Return the entry_id, changed_at and change_id of the changes applied by refreshes."""
        return self._stored("applied", required=False).drop("version")

    def partition_work(self) -> DataFrame:
        """Return per-partition book, byte and time metrics, if partitions loaded their own files."""
        return self._stored("partition_work")

    def _versions(self) -> Mapping[int, _Version]:
        if self.pinned is not None:
            return self.pinned
        return {
            version: _Version(path, files.list_child_names(self.spark, path))
            for version, path in self.tables.versions().items()
        }

    def _stored(self, table: str, required: bool = True) -> DataFrame:
        paths = {
            version: path
            for version, (path, tables) in self._versions().items()
            if table in tables
        }
        if required and not paths:
            raise IndexNotFoundError(
                f"{self.folder} holds no index with a table of {table}"
            )
        return self.tables.read_unfolded(table, paths)

    def _current(self, table: str) -> DataFrame:
        snapshot = self.as_of_now()
        if any(
            {table, "planned_shelves"}.isdisjoint(tables)
            for _, tables in snapshot.pinned.values()
        ):
            raise IndexNotFoundError(
                f"{self.folder} holds no index with all of its {table}"
            )
        return snapshot._unreplaced(
            snapshot._stored(table, required=not snapshot.has("planned_shelves"))
        )

    def _unreplaced(self, df: DataFrame) -> DataFrame:
        if not self.has("replaced_shelves"):
            return df
        replacements = self._stored("replaced_shelves").groupBy("shelf_url")
        latest_replacements = prepare_lookup_table(
            replacements.agg(F.max("version").alias("_replaced_in"))
        )
        is_current = col("version") >= coalesce("_replaced_in", lit(0))
        return (
            df.join(latest_replacements, "shelf_url", "left")
            .where(is_current)
            .select(*df.columns)
        )


def write_records(
    documents: DataFrame, weights: DataFrame, folder: str, replace: bool = False
) -> None:
    """Write one JSON line per document, with its term-to-weight map in descending weight order.

    If ``replace`` is set and ``folder`` exists, a new generation is written to a subdirectory and
    used by later ``read_records`` calls. Old files are kept, so a failed write loses no data.
    """
    spark = documents.sparkSession
    if replace and files.exists(spark, folder):
        folder = f"{folder}/{_GENERATION_PREFIX}{len(_list_generations(spark, folder)) + 2:06d}"
    entities = documents.select("entry_id", "shelf_url", "title")
    _attach_weight_maps(
        entities, weights, "entry_id", _estimate_max_weight_count(documents, weights)
    ).write.json(folder)


def write_shelf_records(
    shelves: DataFrame, shelf_weights: DataFrame, folder: str
) -> None:
    """Like ``write_records``, but write one line per shelf. The weights are scanned twice."""
    entities = shelves.select("shelf_url")
    _attach_weight_maps(
        entities, shelf_weights, "shelf_url", shelf_weights.count()
    ).write.json(folder)


def read_records(
    spark: SparkSession, folder: str, schema: str = RECORDS_SCHEMA
) -> DataFrame:
    """Read records, failing on malformed lines. Pass ``SHELF_RECORDS_SCHEMA`` for shelf records."""
    committed_paths = [
        path
        for path in _list_generations(spark, folder)
        if files.exists(spark, f"{path}/_SUCCESS")
    ]
    return spark.read.json(
        max(committed_paths, default=folder), schema=schema, mode="FAILFAST"
    )


def write_vocabulary(vocabulary: Vocabulary, folder: str) -> None:
    """Write the corpus size and document frequencies."""
    one_row = vocabulary.frequencies.sparkSession.range(0, 1, 1, 1)
    corpus_size = one_row.select(
        lit(vocabulary.n_documents).cast("long").alias("n_documents")
    )
    save_tables(folder, frequencies=vocabulary.frequencies, corpus=corpus_size)


def read_vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Read a vocabulary written by ``write_vocabulary``."""
    corpus_size = (
        spark.read.schema("n_documents long").parquet(f"{folder}/corpus").first()
    )
    frequencies = spark.read.schema("term string, df long").parquet(
        f"{folder}/frequencies"
    )
    return Vocabulary(corpus_size.n_documents, frequencies)


def _list_generations(spark: SparkSession, folder: str) -> list[str]:
    names = files.list_child_names(spark, folder)
    return [f"{folder}/{name}" for name in names if name.startswith(_GENERATION_PREFIX)]


def _estimate_max_weight_count(documents: DataFrame, weights: DataFrame) -> int:
    """Return an upper bound on the weight count, from term counts if available to skip TF-IDF."""
    if "counts" in documents.columns:
        return documents.agg(total(size("counts"))).first()[0]
    return weights.count()


def _attach_weight_maps(
    entities: DataFrame, weights: DataFrame, key: str, n_weights: int
) -> DataFrame:
    """Add weight maps. Tasks scale with ``n_weights`` because the aggregation and join both sort."""
    n_tasks = count_sort_tasks(weights, n_weights)
    entities = entities.repartition(n_tasks, key)
    weights = weights.repartition(n_tasks, key)
    ranked_terms = in_order(struct("term", "weight"), ["rank"])
    weight_maps = weights.groupBy(key).agg(
        map_from_entries(ranked_terms).alias("weights")
    )
    records = entities.join(weight_maps, key, "left")
    return records.withColumn("weights", coalesce("weights", create_map()))
