import random
from itertools import combinations

import pytest

from evenshelf.operators import graph, sharing
from tests.support import create_df, collect_sorted_rows

EDGE_SCHEMA = "source long, target long"
SHELF_BOOK_SCHEMA = "shelf_url string, book_id long"


def test_shortest_depths_handle_long_chains_shortcuts_and_cycles(spark):
    edges = [(n, n + 1) for n in range(11)] + [(11, 0), (0, 2), (0, 2), (50, 0)]
    depths_df = graph.compute_shortest_depths(
        create_df(spark, edges, EDGE_SCHEMA),
        create_df(spark, [(0,), (70,)], "node long"),
    )
    assert collect_sorted_rows(depths_df) == [
        (0, 0),
        (1, 1),
        *((n, n - 1) for n in range(2, 12)),
        (70, 0),
    ]


def test_connected_components_of_chain_star_and_pair(spark, either_plan):
    chain = [(n, n + 1) for n in range(40)]
    star = [(n, 100) for n in range(101, 130)]
    labels_df = graph.connected_components(
        create_df(spark, chain + star + [(200, 201), (201, 200)], EDGE_SCHEMA)
    )
    members = labels_df.toPandas().groupby("component")["node"].apply(sorted)
    assert sorted(members) == [list(range(41)), list(range(100, 130)), [200, 201]]


def test_plan_size_estimates_stay_bounded_across_iterations(spark, monkeypatch):
    n_digits = []
    original_lowest_neighbours = graph._lowest_neighbours

    def spy_lowest_neighbours(edges, seed):
        n_digits.append(
            len(str(edges._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        )
        return original_lowest_neighbours(edges, seed)

    monkeypatch.setattr(graph, "_lowest_neighbours", spy_lowest_neighbours)
    shelf_books = [(f"s{n:02}", book) for n in range(40) for book in (n, n + 1)]
    families_df = sharing.find_shelf_families(
        create_df(spark, shelf_books, SHELF_BOOK_SCHEMA)
    )
    assert collect_sorted_rows(families_df) == [
        (f"s{n:02}", "s00", 40, 41) for n in range(40)
    ]
    assert len(n_digits) > 2 and max(n_digits) < 10


def test_shelf_families_count_shared_books_once(spark):
    shelf_books = [
        ("c", 1),
        ("b", 1),
        ("b", 2),
        ("b", 2),
        ("a", 2),
        ("a", 3),
        ("alone", 4),
    ]
    assert collect_sorted_rows(
        sharing.find_shelf_families(create_df(spark, shelf_books, SHELF_BOOK_SCHEMA))
    ) == [
        ("a", "a", 3, 3),
        ("alone", "alone", 1, 1),
        ("b", "a", 3, 3),
        ("c", "a", 3, 3),
    ]


def test_shelf_overlap_is_complete_when_book_spans_multiple_tiles(spark, either_plan):
    rng = random.Random(10)
    shelves = {
        f"s{n:02}": {*rng.choices(range(1, 30), k=3), *([0] * (n % 2))}
        for n in range(30)
    }
    shelf_books = [
        (shelf, book) for shelf, books in shelves.items() for book in books
    ] * 2
    overlap_df = sharing.compute_shelf_overlap(
        create_df(spark, shelf_books, SHELF_BOOK_SCHEMA), shelves_per_tile=3
    )
    assert collect_sorted_rows(overlap_df) == [
        (
            a,
            b,
            len(shared_books),
            pytest.approx(len(shared_books) / len(shelves[a] | shelves[b])),
        )
        for a, b in combinations(shelves, 2)
        if (shared_books := shelves[a] & shelves[b])
    ]
