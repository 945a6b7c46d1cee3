"""The main job: build and save a TF-IDF index from a manifest and a mirror.

Books are loaded and their terms counted under a partition layout (see ``loading``), and every
output is derived from those counts. TF-IDF is computed in the partitions that loaded each shelf,
unless a shelf or a partition is too large for one task. The layout never affects the result.
"""

import time
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    pmod,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from evenshelf.functions.numbers import floor_div, total
from evenshelf.operators import tfidf
from evenshelf.operators.skew import count_required_tasks
from evenshelf.plans.cataloguing import Crawl
from evenshelf.plans.loading import (
    HOME,
    LAYOUTS,
    SLICED,
    Loader,
    numbered_entries,
    partition_work,
)
from evenshelf.scratch import materialize, materialize_measuring
from evenshelf.session import run_concurrently
from evenshelf.sources import files, index_store
from evenshelf.sources.index_store import SavedIndex
from evenshelf.sources.line_files import read_manifest
from evenshelf.sources.mirrors import LOADED

# Hash bucketing for shelves without a layout: minimum buckets and target term counts per bucket.
MIN_BUCKETS, COUNTS_PER_BUCKET = 16, 8_000_000

_FULL_SUFFIX = "_full"
_BOOKS_PER_CHUNK = 64


class Indexer(Loader):
    """Loads the books in a manifest and builds their TF-IDF index."""

    def run(
        self,
        manifest_folder: str | None,
        output: str,
        mode: str,
        crawl: Crawl | None = None,
    ) -> SavedIndex:
        """Index the books within each shelf, and save the result in the new folder ``output``.

        ``mode`` selects the layout: ``skew`` keeps the manifest's stored partitioning,
        ``partition`` distributes shelves regardless of size, ``pack`` balances them by weight, and
        ``slice`` also splits shelves too large for one partition. Append ``_full`` to also build a
        shelf-level index. Without a manifest folder, the manifest is built from ``crawl``.
        """
        layout_name = mode.removesuffix(_FULL_SUFFIX)
        valid_layouts = (*LAYOUTS, SLICED)
        if layout_name not in valid_layouts:
            raise ValueError(
                f"unknown mode {mode!r}: use one of {valid_layouts}, or append {_FULL_SUFFIX}"
            )
        if files.list_child_names(self.spark, output):
            raise FileExistsError(f"{output} is not empty")

        tables = {}
        if manifest_folder is not None:
            manifest, tables["quarantine"] = read_manifest(self.spark, manifest_folder)
        elif crawl is not None:
            manifest = crawl.manifest().withColumn("file_name", spark_partition_id())
        else:
            raise ValueError("give a manifest folder or a crawl to build one from")

        columns = ["file_name", "shelf_url", "entries", "n_books", "n_bytes"]
        manifest = materialize(manifest.select(*columns))
        plan = self.lay_out(numbered_entries(manifest), manifest, layout_name)
        bags = self.load_bags(plan._replace(entries=plan.entries.drop("file_name")))
        table_builders = [lambda: self.book_tables(bags)]
        if mode.endswith(_FULL_SUFFIX):
            chunked_bags = _repartition_in_chunks(bags, plan.n_partitions)
            table_builders.append(
                lambda: build_shelf_tables(chunked_bags.unionByName(plan.shelves, True))
            )
        for built_tables in run_concurrently(self.spark, *table_builders):
            tables |= built_tables
        index = SavedIndex(self.spark, output)
        index.create(self.rules.stop_words, shelves=plan.shelves, **tables)
        return index

    def export(self, manifest_folder: str, output: str, mode: str) -> None:
        """Build ``index``, then write JSON Lines to ``books`` and, in full mode, ``shelves``."""
        index = self.run(manifest_folder, f"{output}/index", mode)
        index_store.write_records(index.documents(), index.weights(), f"{output}/books")
        if mode.endswith(_FULL_SUFFIX):
            shelves = index.shelves()
            weights = index.shelf_weights()
            index_store.write_shelf_records(shelves, weights, f"{output}/shelves")

    def book_tables(self, bags: DataFrame) -> dict[str, DataFrame]:
        """Build the weight, document and load report tables from the output of ``load_bags``."""
        bucket_col = HOME if HOME in bags.columns else None
        # Failures are rare, so rebalance to avoid writing one small file per partition.
        failed = (
            bags.drop(*tfidf.BAG_COLUMNS)
            .where(col("outcome") != LOADED)
            .hint("rebalance")
        )
        tables = {
            "weights": tfidf.tf_idf_within_groups(
                bags, "entry_id", "shelf_url", home=bucket_col
            ),
            "documents": bags.withColumn("bucket", col("partition_id")),
            "failed_loads": failed,
        }
        if self.mirror.loads_in_place:
            tables["partition_work"] = partition_work(bags)
        return tables

    def time_layouts(
        self,
        manifest_folder: str,
        output: str,
        n_runs: int = 3,
        layouts: Sequence[str] = LAYOUTS,
    ) -> DataFrame:
        """Benchmark the job with ``n_runs`` sequential runs per layout.

        Each run reports its elapsed ``seconds`` and its peak bytes and load time per partition,
        which would be the bottleneck on a cluster with one slot per partition. The layout order
        rotates between runs so that warm-up does not always penalize the same layout.
        """
        if not self.mirror.loads_in_place:
            raise ValueError(
                "a table of files is read alike under all layouts; store it in shards"
            )
        timings = []
        for run in range(n_runs):
            offset = run % len(layouts)
            for name in (*layouts[offset:], *layouts[:offset]):
                start_time = time.perf_counter()
                index = self.run(manifest_folder, f"{output}/{name}-{run}", name)
                seconds = time.perf_counter() - start_time
                peaks = index.partition_work().agg(
                    F.max("loaded_bytes"), F.max("millis") / 1000
                )
                timings.append(
                    (name, run, seconds, index.weights().count(), *peaks.first())
                )

        fastest_layout = min(timings, key=lambda timing: timing[2])[0]
        schema = (
            "layout string, run int, seconds double, n_weights long, "
            "peak_loaded_bytes long, peak_loading_seconds double"
        )
        return self.spark.createDataFrame(timings, schema).withColumns(
            {
                "best_seconds": F.min("seconds").over(Window.partitionBy("layout")),
                "is_fastest_layout": col("layout") == fastest_layout,
            }
        )


def _repartition_in_chunks(bags: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition loaded bags across more tasks if their partitions are too large to merge.

    Entry IDs are consecutive within a shelf, so small chunks of entries can stay co-located.
    """
    n_tasks = count_required_tasks(bags, bags.agg(total(size("counts"))).first()[0])
    if n_tasks <= min(n_partitions, bags.sparkSession.sparkContext.defaultParallelism):
        return bags
    return bags.repartition(
        n_tasks, "shelf_url", floor_div(col("entry_id"), _BOOKS_PER_CHUNK)
    )


def index_texts(
    texts: DataFrame, stop_words: Collection[str], output: str, full: bool = False
) -> SavedIndex:
    """Index entries within their shelves, using text already loaded in a ``body`` column.

    With ``full``, also build a shelf-level index.
    """
    bags, n_counts = stored_bags(tfidf.count_terms(texts, "body", stop_words))
    tables = build_text_tables(bags, n_counts) | (
        build_shelf_tables(bags) if full else {}
    )
    index = SavedIndex(texts.sparkSession, output)
    index.create(stop_words, **tables)
    return index


def stored_bags(bags: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the bags and return them with their number of document-term pairs."""
    return materialize_measuring(bags, total(size("terms")))


def build_text_tables(bags: DataFrame, n_counts: int) -> dict[str, DataFrame]:
    """Build the weight, document and shelf tables from the ``stored_bags`` of preloaded text."""
    return {
        "weights": tfidf.tf_idf_within_groups(bags, "entry_id", "shelf_url"),
        "documents": repartition_by_shelf_bucket(bags, n_counts),
        "shelves": bags.select("shelf_url").distinct(),
    }


def build_shelf_tables(bags: DataFrame) -> dict[str, DataFrame]:
    """Build shelf-level weights, plus the counts and frequencies needed to refresh them."""
    counts = tfidf.merge_bags(bags, "shelf_url")
    frequencies = materialize(tfidf.compute_group_frequency(counts))
    weights = tfidf.apply_group_tf_idf(counts, frequencies, "shelf_url")
    return {
        "shelf_counts": counts,
        "shelf_frequencies": frequencies,
        "shelf_weights": weights,
    }


def repartition_by_shelf_bucket(documents: DataFrame, n_counts: int) -> DataFrame:
    """Repartition documents by their shelf's hash ``bucket``, splitting skewed buckets."""
    n_buckets = max(n_counts // COUNTS_PER_BUCKET, MIN_BUCKETS)
    bucketed = documents.withColumn(
        "bucket", pmod(xxhash64("shelf_url"), lit(n_buckets))
    )
    return bucketed.hint("rebalance", "bucket")


def audit_books(documents: DataFrame) -> DataFrame:
    """Report copies, n_terms and the first failed check (or ok) per shelf, book and file."""
    outcome = (
        when(col("outcome") != LOADED, col("outcome"))
        .when(~col("has_start"), "no_start")
        .when(col("n_terms") == 0, "no_terms")
        .when(~col("has_end"), "no_end")
        .otherwise("ok")
    )
    return documents.groupBy("shelf_url", "book_id", "file_url").agg(
        count("*").alias("copies"),
        F.min("n_terms").cast("long").alias("n_terms"),
        min_by(outcome, "n_terms").alias("outcome"),
    )


def compute_shelf_totals(shelves: DataFrame, index: SavedIndex) -> DataFrame:
    """Compute an index's control totals per shelf: n_docs, n_failed, n_weights and abs_weight."""
    documents = index.documents()
    weights = index.weights()
    document_totals = documents.groupBy("shelf_url").agg(
        count("*").alias("n_docs"), count_if(col("outcome") != LOADED).alias("n_failed")
    )
    weight_totals = weights.groupBy("shelf_url").agg(
        count("*").alias("n_weights"), total(F.abs("weight")).alias("abs_weight")
    )
    return (
        shelves.join(document_totals, "shelf_url", "left")
        .join(weight_totals, "shelf_url", "left")
        .fillna(0)
    )
