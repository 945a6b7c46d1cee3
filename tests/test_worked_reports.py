"""Report tests on a synthetic library small enough to compute every expected value by hand."""

from math import log

import pytest
from pytest import approx

from evenshelf.queries import catalog, layout, meters, search
from evenshelf.queries.inputs import SITE
from tests import odd_library
from tests.support import at, collect_sorted_rows

SHELF = f"{SITE}/wiki/Sea_(Bookshelf)"
BODIES = {
    "a": ["cat cat dog", "dog", "dog eel"],
    "b": ["dog"],
    "c": ["owl é"],
    "d": [None],
}


def make_manifest_row(line_id, file_name, shelf, n_books, n_bytes):
    entries = [(1, '"t"', "u")] * n_books
    return line_id, file_name, odd_library.manifest_line(shelf, entries, n_bytes)


def make_timing_row(timing_id, slot, n_books, n_bytes, duration_ms):
    return timing_id, 1, "pack", slot, "a", n_books, n_bytes, at(0), duration_ms


@pytest.fixture(scope="module")
def library(spark, tmp_path_factory):
    books = [(shelf, body) for shelf, bodies in BODIES.items() for body in bodies]
    anchors = "".join(
        f'<a title="ebook:{book_id}">Title</a>' for book_id in (1, 2, 2, 4)
    )
    rows_per_transformer = {1: 5, 2: 4, 3: 3, 4: 3, 5: 1, None: 9}
    tables = {
        "shelf_texts": [
            (n, url, n, n, None, body, at(0)) for n, (url, body) in enumerate(books)
        ],
        "search_queries": [(1, "The cat, CAT and dog")],
        "text_rules": [("stop_word", "the")],
        "manifest_lines": [
            make_manifest_row(0, "f0", "a", 4, 10),
            make_manifest_row(1, "f0", "b", 1, 100),
            make_manifest_row(2, "f1", "c", 2, 30),
            make_manifest_row(3, "f1", "d", 1, 10),
            (4, "f2", "a made-up log line"),
        ],
        # Each successful attempt takes 10 ms + 100 ms per book + 1 ms per byte.
        "shelf_timings": [
            make_timing_row(0, 0, 1, 10, 120),
            make_timing_row(1, 0, 2, 10, 220),
            make_timing_row(2, 1, 1, 50, 160),
            make_timing_row(3, 1, 9, 99, None),
        ],
        "wiki_pages": [
            (
                f"{SITE}/wiki/Category:Bookshelf",
                at(0),
                '<a href="/wiki/Sea_(Bookshelf)">Sea</a>',
            ),
            (SHELF, at(0), anchors),
        ],
        "id_list_lines": [(0, "f", f'["{SHELF}" (1 2 3)]')],
        "meter_readings": [
            (meter, transformer, at(transformer or 0), at(9), 1, 1)
            for transformer, n_rows in rows_per_transformer.items()
            for meter in range(n_rows)
        ],
    }
    empty_tables = dict.fromkeys(odd_library.TABLES, [])
    return odd_library.write_tables(
        tmp_path_factory.mktemp("worked"), empty_tables | tables
    )


def test_straggler_report(spark, library):
    assert collect_sorted_rows(layout.straggler_report(spark, library)) == [
        (1, "pack", 0, 2, 0, 3, 20, 340, approx(340 / 250), True),
        (1, "pack", 1, 2, 1, 1, 50, 160, approx(160 / 250), False),
    ]


def test_skew_profile(spark, library):
    # The shelves have 3, 1, 1 and 1 books, and 21, 3, 6 and 0 bytes.
    assert collect_sorted_rows(layout.shelf_skew_profile(spark, library)) == [
        ("books", 4, 6, 1.0, 3, "a", 2.0, 2),
        ("bytes", 4, 30, 4.5, 21, "a", approx(2.8), 2),
    ]


def test_catalog_drift(spark, library):
    assert collect_sorted_rows(catalog.catalog_drift(spark, library)) == [
        (SHELF, 2, 1, 2, "recounted"),
        (SHELF, 3, 1, 0, "removed"),
        (SHELF, 4, 0, 1, "added"),
    ]


def test_compare_shelf_weights(spark, library):
    # Packing by book count gives the bins a | c b d, and packing by bytes gives b | c a d.
    # The blended weights 1.25, 1.1, 0.8 and 0.35 give b | a | c d.
    assert collect_sorted_rows(layout.compare_shelf_weights(spark, library)) == [
        ("blended", 3, 4, 100),
        ("books", 2, 4, 140),
        ("bytes", 2, 7, 100),
    ]


def test_bin_count_sweep(spark, library):
    # Two bins of capacity 5 get loads of 5 + 3 and 4 + 3 + 1. Four bins get 5, 4 + 1, 3 and 3.
    assert collect_sorted_rows(meters.bin_count_sweep(spark, library)) == [
        (2, 2, 8, 8),
        *((n, 4, 5, 5) for n in (4, 6, 8, 12, 16, 32, 64)),
    ]


def test_partition_loads(spark, library):
    packed_skew = approx(100 / (150 / 16))
    stored_skew = approx(110 / 50)
    assert collect_sorted_rows(layout.partition_load_report(spark, library)) == [
        ("packed", 0, 1, 1, 100, packed_skew),
        ("packed", 1, 1, 4, 10, packed_skew),
        ("packed", 2, 2, 3, 40, packed_skew),
        *(
            ("packed", partition_id, 0, 0, 0, packed_skew)
            for partition_id in range(3, 16)
        ),
        ("stored", 0, 2, 5, 110, stored_skew),
        ("stored", 1, 2, 3, 40, stored_skew),
        ("stored", 2, 0, 0, 0, stored_skew),
    ]


def test_term_coverage(spark, library):
    # Every book in shelves a and b contains "dog", so its TF-IDF weight is negative there.
    assert collect_sorted_rows(search.query_term_coverage(spark, library)) == [
        (1, "and", 1, 0, 0, 0),
        (1, "cat", 2, 1, 1, 1),
        (1, "dog", 1, 4, 4, 0),
    ]


def test_search_shelves_then_books(spark, library):
    shelf_a_score = approx(2 * 2 / 6 * log(4 / 2) + 3 / 6 * log(4 / 3))
    shelf_b_score = approx(log(4 / 3))
    assert collect_sorted_rows(search.search_shelves_then_books(spark, library)) == [
        (
            1,
            1,
            1,
            "a",
            shelf_a_score,
            0,
            approx(2 * 2 / 3 * log(3 / 2) + 1 / 3 * log(3 / 4)),
        ),
        (1, 1, 2, "a", shelf_a_score, 2, approx(1 / 2 * log(3 / 4))),
        (1, 1, 3, "a", shelf_a_score, 1, approx(log(3 / 4))),
        (1, 2, 1, "b", shelf_b_score, 3, approx(log(1 / 2))),
        (1, 3, 1, "c", 0, 4, 0),
    ]


def test_packing_by_learned_cost(spark, library):
    # Shelf a sets the capacity at 331. Then c and b share a worker, and d no longer fits there.
    assert collect_sorted_rows(layout.pack_by_learned_cost(spark, library)) == [
        ("a", 3, 21, 331, 0),
        ("b", 1, 3, 113, 1),
        ("c", 1, 6, 116, 1),
        ("d", 1, 0, 110, 2),
    ]
