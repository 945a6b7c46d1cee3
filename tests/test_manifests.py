import random

from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct, when

from evenshelf.functions import lines, urls
from evenshelf.operators import catalog, manifest
from evenshelf.plans import cataloguing
from evenshelf.queries import inputs
from evenshelf.sources import line_files
from evenshelf.sources.tables import read_table
from tests.odd_library import MIRROR, file_url, manifest_line
from tests.support import (
    at,
    evaluate_column_function,
    create_df,
    settings,
    collect_sorted_rows,
)


def test_titles_round_trip_through_formatting_and_parsing(spark):
    rng = random.Random(3)
    fragments = ['"', "\\", "n", "\n", "\r", "\t", "] ", "[[1 ", "%s", "$1", "é", ")}"]
    titles = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(500)]

    def round_trip(title):
        entry = struct(
            lit(7).alias("book_id"), title.alias("title"), lit("u").alias("file_url")
        )
        line = lines.format_manifest_line(lit("s"), array(entry, entry), lit(1))
        return when(lines.is_manifest_line(line), lines.entries(line)["title"])

    assert evaluate_column_function(spark, round_trip, titles) == [
        [title, title] for title in titles
    ]


def test_is_manifest_line_requires_exact_format(spark):
    valid_line = manifest_line("s", [(1, '"t"', "u")], 2)
    # Synthetic lines, each deliberately corrupted in one way.
    malformed_lines = [
        valid_line + "\n",
        valid_line[:-1],
        valid_line.replace(", ", ","),
        valid_line.replace('"t"', '"\\x"'),
        valid_line.replace('"u"', '""'),
        valid_line.replace("1", "١"),
        valid_line.replace('"t"', '{:tag :i, :attrs nil, :content ("t"'),
        None,
    ]
    assert evaluate_column_function(
        spark, lines.is_manifest_line, [valid_line, *malformed_lines]
    ) == [True] + [False] * len(malformed_lines)


def test_parses_very_long_lines(spark):
    line = manifest_line("s", [(n, '"a \\" b"', "u") for n in range(30_000)], 2)
    manifest_df = manifest.parse_manifest(
        create_df(spark, [(line,)], "line_text string")
    ).accepted
    assert collect_sorted_rows(manifest_df, "n_books", F.size("entries")) == [
        (30_000, 30_000)
    ]
    id_list_line = f'["s" ({" ".join(map(str, range(100_000)))})]'
    id_lists_df = manifest.parse_id_lists(
        create_df(spark, [(id_list_line,)], "line_text string")
    ).accepted
    assert manifest.explode_id_lists(id_lists_df).count() == 100_000


def test_candidate_urls_are_ordered_by_priority(spark):
    assert evaluate_column_function(
        spark,
        lambda book_id: urls.build_candidate_urls(book_id, "m"),
        [7, 10, 123],
        "long",
    ) == [
        ["m/0/7/7.txt", "m/0/7/7-8.txt", "m/0/7/7-0.txt"],
        ["m/1/10/10.txt", "m/1/10/10-8.txt", "m/1/10/10-0.txt"],
        ["m/1/2/123/123.txt", "m/1/2/123/123-8.txt", "m/1/2/123/123-0.txt"],
    ]


def test_missing_file_does_not_misalign_book_ids_and_urls(spark):
    sizes = {
        (7, ".txt"): 100,
        (7, "-8.txt"): 110,
        (123, "-8.txt"): 200,
        (123, "-0.txt"): 210,
    }
    probes = [
        (file_url(*file_key), at(0), 200, size) for file_key, size in sizes.items()
    ]
    files_df = catalog.select_preferred_files(
        create_df(spark, probes, "mirror_listing"), MIRROR
    )
    id_lists = manifest.parse_id_lists(
        create_df(spark, [(1, "f", '["s" (7 99 123 7)]')], "id_list_lines")
    )
    expected_urls = [file_url(7), file_url(123, "-8.txt"), file_url(7)]
    assert collect_sorted_rows(
        catalog.build_manifest_from_id_lists(id_lists.accepted, files_df)
    ) == [(1, "s", [7, 123, 7], expected_urls, 1, 400)]


def test_line_files_preserve_line_order(spark, tmp_path, either_plan):
    rows = [(line_id, f"line {line_id * 7 % 60}") for line_id in range(60)]
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "30",
    }
    with settings(spark, small_partitions_conf):
        lines_df = create_df(spark, rows[::-1], "line_id long, line_text string")
        line_files.write_lines(lines_df, f"{tmp_path}/lines", "line_id")
        reloaded_df = line_files.read_lines_in_order(spark, f"{tmp_path}/lines")
        assert collect_sorted_rows(reloaded_df, "line_id", "line_text") == rows


def test_import_keeps_empty_shelves_and_quarantines_malformed_lines(
    spark, odd_dir, tmp_path
):
    input_dir = inputs.export_line_files(spark, odd_dir, "manifest_lines")
    imported_df = cataloguing.import_manifest(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(imported_df, "n_books") == [
        (0,),
        (1,),
        (1,),
        (1,),
        (1,),
        (5,),
    ]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 9


def test_built_catalog_can_be_read_as_manifest(spark, odd_dir, tmp_path):
    crawl = inputs.load_crawl(spark, odd_dir)
    cataloguing.build_catalog(crawl, f"{tmp_path}/manifest")
    reloaded_df, malformed_df = line_files.read_manifest(spark, f"{tmp_path}/manifest")
    columns = ["shelf_url", "entries", "n_bytes"]
    assert malformed_df.isEmpty()
    assert collect_sorted_rows(reloaded_df, *columns) == collect_sorted_rows(
        crawl.manifest(), *columns
    )


def test_built_id_lists_can_be_read_back(spark, odd_dir, tmp_path):
    pages_df = read_table(spark, odd_dir, "wiki_pages")
    id_lists_df = cataloguing.build_id_lists(pages_df, inputs.SITE, f"{tmp_path}/ids")
    reloaded_df = line_files.read_id_lists(spark, f"{tmp_path}/ids").accepted
    assert collect_sorted_rows(
        reloaded_df, "shelf_url", F.size("book_ids")
    ) == collect_sorted_rows(id_lists_df, "shelf_url", "n_ids")


def test_repair_preserves_lines_and_titles_and_is_idempotent(spark, tmp_path):
    probes = [(file_url(1), at(0), 200, 10), (file_url(2), at(0), 200, None)]
    broken_lines = [
        manifest_line(
            "z", [(9, '"Gone"', "x"), (1, '"A\\tB"', "x"), (2, '"C"', file_url(2))], 99
        ),
        "a made-up log line",
        manifest_line("a", [(9, '"Gone"', "x")], 99),
    ]
    expected = [
        (
            0,
            manifest_line(
                "z", [(1, '"A\\tB"', file_url(1)), (2, '"C"', file_url(2))], 10
            ),
        ),
        (1, manifest_line("a", [], 0)),
    ]
    lines_df = create_df(
        spark, [(n, "f", line) for n, line in enumerate(broken_lines)], "manifest_lines"
    )
    for attempt, expected_actions in enumerate(
        [{"dropped", "replaced", "kept"}, {"kept"}]
    ):
        output_dir = f"{tmp_path}/{attempt}"
        actions_df = cataloguing.repair_manifest(
            lines_df, create_df(spark, probes, "mirror_listing"), MIRROR, output_dir
        )
        lines_df = line_files.read_lines_in_order(spark, f"{output_dir}/manifest")
        assert {row.action for row in actions_df.collect()} == expected_actions
        assert collect_sorted_rows(lines_df, "line_id", "line_text") == expected
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/0/quarantine"), "line_text"
    ) == [(broken_lines[1],)]
