import io
import random
import time

import pytest
from pyspark.sql.functions import col

from evenshelf.operators.manifest import parse_manifest
from evenshelf.plans import placing
from evenshelf.queries import manifests
from evenshelf.sources.file_tables import TableMirror
from evenshelf.sources.tables import read_table, save
from tests import plain
from tests.odd_library import MIRROR, manifest_line
from tests.support import create_df, get_executed_plan, collect_sorted_rows

# Synthetic files; the second is deliberately not valid UTF-8.
FILES = {"1/a.txt": b"\xef\xbb\xbfone\r\n", "1/2/b.txt": b"caf\xe9", "empty.txt": b""}
MIRROR_TYPES = ["table", "buckets", "shards", "folder", "web"]
FILE_SCHEMA = "url string, raw_bytes binary"


@pytest.fixture
def mirror_folder(tmp_path):
    for name, content in FILES.items():
        path = tmp_path / "a mirror" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return tmp_path / "a mirror"


def create_manifest_df(spark, *file_names):
    line = manifest_line(
        "s", [(1, '"t"', f"{MIRROR}/{name}") for name in file_names], 0
    )
    return parse_manifest(create_df(spark, [(line,)], "line_text string")).accepted


@pytest.mark.parametrize("steps", [[], [lambda df: df]], ids=["whole", "condensed"])
def test_loads_every_entry_when_urls_are_skewed(spark, either_plan, steps):
    mirror = TableMirror(create_df(spark, [("hot", b"x"), ("bad", None)], FILE_SCHEMA))
    urls = ["hot"] * 600 + ["gone"] * 300 + ["bad"]
    loaded_df = mirror.load(
        create_df(spark, enumerate(urls), "entry_id long, file_url string"), *steps
    )
    assert collect_sorted_rows(loaded_df.groupBy("outcome", "raw_bytes").count()) == [
        ("loaded", b"x", 600),
        ("missing", None, 300),
        ("unreadable", None, 1),
    ]


def test_bucketed_mirror_joins_without_sort_and_leaves_no_persistent_table(
    spark, tmp_path, either_plan
):
    files_df = spark.range(0, 500, 1, 7).selectExpr(
        "'u' || id AS url", "binary('x') AS raw_bytes"
    )
    mirror = TableMirror.store(files_df, f"{tmp_path}/buckets", 4)
    plan = get_executed_plan(mirror.load(files_df.select(col("url").alias("file_url"))))
    assert (
        "Bucketed: true" in plan and "ShuffledHashJoin" in plan and "Sort" not in plan
    )
    assert len(list(tmp_path.glob("buckets/*.parquet"))) == 4
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    with pytest.raises(FileExistsError):
        TableMirror.store(files_df, f"{tmp_path}/buckets", 4)


def test_empty_bucketed_mirror_can_be_reopened(spark, tmp_path):
    TableMirror.store(create_df(spark, [], "book_files"), f"{tmp_path}/buckets", 4)
    urls_df = create_df(spark, [("absent",)], "file_url string")
    loaded_df = TableMirror.open(spark, f"{tmp_path}/buckets").load(urls_df)
    assert collect_sorted_rows(loaded_df, "file_url", "outcome") == [
        ("absent", "missing")
    ]


def test_sharding_preserves_all_file_contents(spark, tmp_path, either_plan):
    files = [(f"u{n:02}", bytes([n]) * (n * 7 % 23)) for n in range(30)] + [
        ("unread", None)
    ]
    files_df = create_df(spark, files, "url string, raw_bytes binary")
    shards_df = placing.write_shards(files_df, str(tmp_path), shard_bytes=20)
    assert collect_sorted_rows(shards_df, "url", "raw_bytes") == files
    assert collect_sorted_rows(shards_df, "url", "shard") == collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/locations")
    )


def test_shard_size_and_count_are_bounded(spark, either_dir):
    assignments_pdf = manifests.write_file_shards(spark, either_dir).toPandas()
    shard_stats = assignments_pdf.groupby("shard")["n_bytes"].agg(["sum", "count"])
    assert (
        len(assignments_pdf)
        == assignments_pdf["url"].nunique()
        == read_table(spark, either_dir, "book_files").count()
    )
    assert (
        (shard_stats["sum"] <= manifests.SHARD_BYTES) | (shard_stats["count"] == 1)
    ).all()
    reference_bins, _ = plain.pack(
        sorted(assignments_pdf["n_bytes"], reverse=True), manifests.SHARD_BYTES
    )
    assert len(shard_stats) <= 1.15 * len(set(reference_bins)) + 1
