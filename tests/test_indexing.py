import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from evenshelf import limits
from evenshelf.plans import indexing as job
from evenshelf.plans import searching
from evenshelf.plans.indexing import Indexer
from evenshelf.plans.resuming import ResumableIndex
from evenshelf.scratch import materialize
from evenshelf.sources import files
from evenshelf.sources.file_tables import TableMirror
from evenshelf.sources.index_store import IndexNotFoundError
from evenshelf.sources.line_files import read_manifest
from evenshelf.sources.rules import TextRules
from tests.odd_library import file_url, manifest_line
from tests.support import (
    create_df,
    collect_sorted_rows,
)

BOOKS = {1: "cat sat cat", 2: "dog sat", 3: "bird", 4: "fish cat"}
SHELVES = {"pets": [1, 2, 3, 99], "water": [4], "sky": [3, 3], "bare": []}
NO_BROADCAST_CONF = {
    limits.MAX_BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
}


def book_files(spark):
    rows = [
        (file_url(n), f"*** START OF\n{BOOKS[n]}\n*** END OF".encode()) for n in BOOKS
    ]
    return create_df(spark, rows, "url string, raw_bytes binary")


class SpyMirror:
    """A mirror of synthetic book files that records which shelves were loaded."""

    loads_in_place = False

    def __init__(self, spark):
        self._table = TableMirror(materialize(book_files(spark)))
        self.loaded = []

    def load(self, df, *steps):
        self.loaded += {row.shelf_url for row in df.collect()}
        return self._table.load(df, *steps)


@pytest.fixture
def manifest_folder(tmp_path):
    lines = [
        manifest_line(
            shelf,
            [(book, f'"Book {book}"', file_url(book)) for book in books],
            len(books),
        )
        for shelf, books in SHELVES.items()
    ]
    (tmp_path / "manifest").mkdir()
    (tmp_path / "manifest" / "part-0").write_text(
        "\n".join([*lines, "a made-up log line"])
    )
    return str(tmp_path / "manifest")


@pytest.fixture
def indexer(spark):
    return Indexer(spark, SpyMirror(spark))


def test_full_run_loads_once_and_builds_searchable_index(
    spark, indexer, manifest_folder, tmp_path
):
    output = f"{tmp_path}/index"
    index = indexer.run(manifest_folder, output, "pack_full")
    assert sorted(indexer.mirror.loaded) == ["pets", "sky", "water"]
    assert collect_sorted_rows(index.failed_loads(), "file_url", "outcome") == [
        (file_url(99), "missing")
    ]
    assert collect_sorted_rows(index.tables.read("quarantine"), "line_text") == [
        ("a made-up log line",)
    ]

    assert searching.score_books(spark, output, "Dog").count() == 7
    top_books_df = searching.best_books_by_shelf(spark, output, "the DOG")
    assert collect_sorted_rows(top_books_df, "shelf_url", "title") == [
        ("pets", "Book 2"),
        ("sky", "Book 3"),
        ("water", "Book 4"),
    ]
    top_shelves_df = searching.best_shelves(spark, output, "fish", k=2)
    assert collect_sorted_rows(top_shelves_df, "rank", "shelf_url") == [
        (1, "water"),
        (2, "bare"),
    ]


def test_shelf_index_is_saved_only_in_full_mode(indexer, manifest_folder, tmp_path):
    indexer.export(manifest_folder, str(tmp_path), "skew")
    assert (tmp_path / "books").exists() and not (tmp_path / "shelves").exists()
    with pytest.raises(IndexNotFoundError, match="shelf_weights"):
        searching.best_shelves(indexer.spark, f"{tmp_path}/index", "fish")
    with pytest.raises(FileExistsError):
        indexer.run(manifest_folder, f"{tmp_path}/index", "skew")


@pytest.mark.parametrize("mode", ["packed", "pack_half", "_full", ""])
def test_unknown_mode_raises_before_writing(indexer, manifest_folder, tmp_path, mode):
    with pytest.raises(ValueError, match="unknown mode"):
        indexer.run(manifest_folder, f"{tmp_path}/index", mode)
    assert not (tmp_path / "index").exists()


def write_large_manifest(output_dir):
    """Write a manifest of 200 shelves with three books each and return its path."""
    books = [(book, '"t"', file_url(book)) for book in (1, 2, 4)]
    (output_dir / "lines").write_text(
        "\n".join(manifest_line(f"s{n}", books, 0) for n in range(200))
    )
    return f"{output_dir}/lines"


def test_time_layouts_rejects_mirror_that_ignores_partitioning(
    indexer, manifest_folder, tmp_path
):
    with pytest.raises(ValueError, match="shards"):
        indexer.time_layouts(manifest_folder, f"{tmp_path}/timed")


def test_custom_shelf_weight_controls_partition_assignment(
    indexer, manifest_folder, tmp_path
):
    weight = when(col("shelf_url") == "water", 10).otherwise(col("n_books"))
    custom_indexer = replace(indexer, n_partitions=2, shelf_weight=weight)
    documents_df = custom_indexer.run(
        manifest_folder, f"{tmp_path}/index", "pack"
    ).documents()
    assert dict(collect_sorted_rows(documents_df, "shelf_url", "partition_id")) == {
        "water": 0,
        "pets": 1,
        "sky": 1,
    }


def test_warns_when_books_are_empty_after_stripping(
    indexer, manifest_folder, tmp_path, caplog
):
    custom_indexer = replace(indexer, rules=TextRules(start_markers=("never there",)))
    index = custom_indexer.run(manifest_folder, f"{tmp_path}/index", "skew")
    assert "6 loaded books strip to nothing" in caplog.text
    outcomes_df = job.audit_books(index.documents()).groupBy("outcome").sum("copies")
    assert collect_sorted_rows(outcomes_df) == [("missing", 1), ("no_start", 6)]


def test_build_resumes_after_stop_and_crash(
    indexer, manifest_folder, tmp_path, monkeypatch
):
    index = ResumableIndex(indexer, f"{tmp_path}/index")
    assert index.build(manifest_folder, n_batches=2, stop_after=1) == 1
    first_shelves = collect_sorted_rows(index.shelves())
    first_weights = collect_sorted_rows(index.saved.weights())
    assert first_shelves == [("sky", 1), ("water", 1)]
    with pytest.raises(IndexNotFoundError, match="still lacks 1"):
        searching.score_books(indexer.spark, f"{tmp_path}/index", "dog")

    def fail_commit(*_):
        raise OSError("stopped after writing the batch, before committing it")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(files, "touch", fail_commit)
        index.build(manifest_folder)
    assert (
        collect_sorted_rows(index.shelves()),
        collect_sorted_rows(index.saved.weights()),
    ) == (first_shelves, first_weights)

    indexer.mirror.loaded.clear()
    assert index.build(manifest_folder) == 0
    assert indexer.mirror.loaded == ["pets"]
    assert collect_sorted_rows(index.shelves()) == [
        ("bare", 2),
        ("pets", 2),
        *first_shelves,
    ]

    written_paths = sorted((tmp_path / "index").rglob("*"))
    assert index.build(manifest_folder) == 0
    assert sorted((tmp_path / "index").rglob("*")) == written_paths
    single_run_index = indexer.run(manifest_folder, f"{tmp_path}/whole", "skew")
    assert collect_sorted_rows(
        index.saved.weights().drop("version")
    ) == collect_sorted_rows(single_run_index.weights().drop("version"))
    scores_df = searching.score_books(indexer.spark, f"{tmp_path}/index", "dog")
    assert collect_sorted_rows(scores_df.where("score > 0"), "title") == [("Book 2",)]


def test_batches_are_balanced_without_global_queue(
    indexer, manifest_folder, tmp_path, no_single_queue
):
    index = ResumableIndex(indexer, f"{tmp_path}/index")
    assert index.build(manifest_folder, n_batches=2, stop_after=0) == 2
    loads_df = (
        index.tables.read("planned_shelves")
        .groupBy("batch")
        .agg(F.sum(col("n_books") + 1))
    )
    assert collect_sorted_rows(loads_df) == [(1, 5), (2, 6)]
