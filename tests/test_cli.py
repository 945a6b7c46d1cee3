import pytest

from evenshelf import cli
from evenshelf.models.shelf_cost import ShelfCost
from evenshelf.queries.inputs import MIRROR_ROOT, SITE, export_line_files
from evenshelf.sources.index_store import SavedIndex
from tests.odd_library import TABLES, manifest_line
from tests.support import collect_sorted_rows


def run(command, **options):
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_pipeline_from_pages_to_search(spark, odd_dir, tmp_path, capsys):
    files = f"{odd_dir}/book_files.parquet"
    rules = f"{odd_dir}/text_rules.parquet"
    mirror_options = {
        "probes": f"{odd_dir}/mirror_listing.parquet",
        "mirror_root": MIRROR_ROOT,
    }
    manifest = tmp_path / "manifest"
    index = tmp_path / "index"
    run(
        "catalog",
        pages=f"{odd_dir}/wiki_pages.parquet",
        site=SITE,
        output=manifest,
        **mirror_options,
    )
    run("audit", manifest=manifest, files=files, output=tmp_path / "audit")
    assert (
        spark.read.parquet(f"{tmp_path}/audit")
        .where("NOT well_formed OR n_mispaired > 0")
        .isEmpty()
    )

    run(
        "index",
        manifest=manifest,
        files=files,
        rules=rules,
        mode="pack_full",
        output=index,
    )
    run("search", index=index, query="w5")
    assert "In bold" in capsys.readouterr().out
    run("audit-index", index=index)
    assert "ok|" in capsys.readouterr().out
    run("refresh", index=index, changes=f"{odd_dir}/text_changes.parquet")
    assert list(SavedIndex(spark, str(index)).tables.versions()) == [0, 1]


def test_pipeline_from_shards_to_compacted_and_inverted_index(
    spark, odd_dir, tmp_path, capsys
):
    files = f"{odd_dir}/book_files.parquet"
    manifest = export_line_files(spark, odd_dir, "manifest_lines")
    shards, index, compacted = (
        tmp_path / name for name in ("shards", "index", "compacted")
    )
    run("store-mirror", files=files, output=shards)
    load_options = {"manifest": manifest, "shards": shards, "partitions": 2}
    run("compare-layouts", **load_options, output=tmp_path / "layouts")
    assert spark.read.parquet(f"{tmp_path}/layouts/partitions").count() > 3
    run("index", **load_options, mode="pack_full", output=index)
    run("refresh", index=index, changes=f"{odd_dir}/text_changes.parquet")
    run("compact", index=index, output=compacted)
    run(
        "invert",
        index=compacted,
        ranking="books-per-shelf",
        output=tmp_path / "inverted",
    )
    run("search", index=tmp_path / "inverted", find="inverted", query="w5")
    assert "n_matched" in capsys.readouterr().out


def test_loads_from_bucketed_mirror(spark, odd_dir, tmp_path):
    run(
        "store-mirror",
        files=f"{odd_dir}/book_files.parquet",
        buckets=2,
        output=tmp_path / "copy",
    )
    manifest = export_line_files(spark, odd_dir, "manifest_lines")
    run("load", manifest=manifest, files=tmp_path / "copy", output=tmp_path / "out")
    assert (
        not spark.read.parquet(f"{tmp_path}/out/texts")
        .where("outcome = 'loaded'")
        .isEmpty()
    )


def test_pipeline_from_probed_mirror_to_exported_records(spark, odd_dir, tmp_path):
    mirror_options = {
        "files": f"{odd_dir}/book_files.parquet",
        "mirror_root": MIRROR_ROOT,
    }
    run(
        "catalog",
        pages=f"{odd_dir}/wiki_pages.parquet",
        site=SITE,
        output=tmp_path,
        **mirror_options,
    )
    ShelfCost(1.0, 2.0, 0.0).save(spark, f"{tmp_path}/cost")
    paths = {"manifest": tmp_path / "manifest", "shelf_cost": tmp_path / "cost"}
    run("export", mode="pack_full", output=tmp_path / "out", **paths, **mirror_options)
    n_shelves = spark.read.text(f"{tmp_path}/manifest").count()
    assert spark.read.json(f"{tmp_path}/out/shelves").count() == n_shelves > 0


def test_resolves_id_lists_to_manifest_table(spark, odd_dir, tmp_path):
    mirror_options = {
        "probes": f"{odd_dir}/mirror_listing.parquet",
        "mirror_root": MIRROR_ROOT,
    }
    run(
        "id-lists",
        pages=f"{odd_dir}/wiki_pages.parquet",
        site=SITE,
        output=tmp_path / "ids",
    )
    run(
        "resolve",
        id_lists=tmp_path / "ids",
        output=tmp_path / "resolved",
        **mirror_options,
    )
    assert spark.read.parquet(f"{tmp_path}/resolved/manifest").count() == 3


def test_fetch_repair_and_resume_against_mirror(spark, tmp_path, capsys):
    (tmp_path / "mirror/0/7").mkdir(parents=True)
    (tmp_path / "mirror/0/7/7.txt").write_text("*** START OF\na made-up book")
    root = (tmp_path / "mirror").as_uri()
    entries = [(7, '"Right"', f"{root}/0/7/7.txt"), (7, '"Wrong"', f"{root}/0/8/8.txt")]
    (tmp_path / "lines").write_text(manifest_line("s", entries, 0))

    source_options = {"manifest": tmp_path / "lines", "mirror_root": root}
    repaired_dir = tmp_path / "new"
    run("fetch", **source_options, requests_per_second=100, output=tmp_path / "fetched")
    run(
        "repair",
        **source_options,
        probes=tmp_path / "fetched/probes",
        output=repaired_dir,
    )
    mirror_options = {"mirror_root": root, "files_folder": tmp_path / "mirror"}
    run(
        "resume",
        manifest=repaired_dir / "manifest",
        **mirror_options,
        output=tmp_path / "index",
    )
    assert capsys.readouterr().out == "0 batches left\n"
    documents_df = SavedIndex(spark, f"{tmp_path}/index").documents()
    assert collect_sorted_rows(documents_df, "title", "outcome") == [
        ("Right", "loaded"),
        ("Wrong", "loaded"),
    ]


def test_pack_assigns_or_rejects_every_item(spark, odd_dir, tmp_path):
    run("pack", items=f"{odd_dir}/weighted_items.parquet", bins=2, output=tmp_path)
    bins_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("bins", "rejects")
    )
    assert collect_sorted_rows(bins_df.select("bin").distinct()) == [(0,), (1,)]
    assert (bins_df.count(), rejected_df.count()) == (
        len(TABLES["weighted_items"]) - 4,
        4,
    )


def test_trials_and_predict_use_selected_models(spark, odd_dir, tmp_path):
    readings = f"{odd_dir}/meter_readings.parquet"
    run("trials", readings=readings, split="2024-03-09", models="mean", output=tmp_path)
    assert set(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/trials"), "model")
    ) == {("mean",)}
    run("predict", readings=readings, trials=tmp_path, output=tmp_path / "predicted")
    assert not spark.read.parquet(f"{tmp_path}/predicted").dropna().isEmpty()


def test_reports_are_run_by_name(spark, odd_dir, tmp_path):
    run("report", name="network_totals", data=odd_dir, output=tmp_path / "totals")
    assert spark.read.parquet(f"{tmp_path}/totals").count() == 1
    with pytest.raises(SystemExit, match="network_totals"):
        run("report", name="no_such_report", data=odd_dir)
