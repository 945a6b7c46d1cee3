import random

import pytest
from pyspark.sql.functions import col, lit, rand, when

from evenshelf.plans.searching import best_of_inverted
from evenshelf.sources.index_store import IndexNotFoundError
from evenshelf.sources.inverted_index import InvertedIndex
from tests import plain
from tests.support import create_df, count_scanned_rows, collect_sorted_rows

# Maps each term to (fraction of documents containing it, possible weights).
TERMS = {
    "every": (1.0, [-0.01, -0.02, -0.5]),
    "common": (0.8, [0.01, 0.02, 0.03]),
    "mixed": (0.5, [-1.0, 0.0, 0.2, 1.0]),
    "tied": (0.4, [0.5, 0.5 + 1e-12]),
    "spread": (0.3, [step / 50 for step in range(50)]),
    "zero": (0.3, [0.0]),
    "rare": (0.05, [0.9, 1.0, 1.01]),
    "lone": (0.005, [3.0]),
}


def build_random_index(keys):
    rng, index = random.Random(1), {}
    for key in keys:
        doc_terms = [
            term for term, (fraction, _) in TERMS.items() if rng.random() < fraction
        ]
        index[key] = {term: rng.choice(TERMS[term][1]) for term in doc_terms}
    return index


def generate_random_queries():
    rng = random.Random(2)
    term_lists = (
        rng.choices([*TERMS, "unknown"], k=rng.randint(2, 5)) for _ in range(120)
    )
    return [None, "", "the", *TERMS, *map(" ".join, term_lists)]


@pytest.mark.parametrize(
    ("key", "keys", "k"),
    [
        ("entry_id long", [-(2**63), 2**63 - 1, *(n**7 for n in range(-150, 150))], 5),
        ("shelf_url string", [f"s{number}" for number in range(300)], 1),
    ],
    ids=["scattered_books", "shelves"],
)
def test_block_skipping_preserves_top_k(spark, tmp_path, either_plan, key, keys, k):
    index = build_random_index(keys)
    queries = generate_random_queries()
    key_col = key.split()[0]
    rows = [
        (doc_id, *posting)
        for doc_id, vector in index.items()
        for posting in vector.items()
    ]
    weights_df = create_df(spark, rows, f"{key}, term string, weight double")
    docs_df = create_df(spark, zip(keys), key)
    InvertedIndex(spark, str(tmp_path)).create(
        weights_df, docs_df, key_col, ["the"], block_size=4
    )

    queries_df = create_df(spark, enumerate(queries), "search_queries")
    top_k_df = best_of_inverted(spark, str(tmp_path), queries_df, k)
    assert collect_sorted_rows(
        top_k_df, "query_id", "rank", key_col, "score", "n_matched"
    ) == [
        (
            query_id,
            rank,
            doc_id,
            pytest.approx(score),
            len(index[doc_id].keys() & plain.terms(text)),
        )
        for query_id, text in enumerate(queries)
        for rank, (doc_id, score) in enumerate(plain.ranking(index, text)[:k], 1)
    ]


def test_block_skipping_preserves_top_k_per_shelf(spark, tmp_path, either_plan):
    index = build_random_index(range(-50, 250))
    queries = generate_random_queries()
    rng = random.Random(3)
    names = ["hot", None, "few", *"abcdefgh"]
    sizes = [150, 60, 12, *[1] * 8]
    shelf_by_book = dict(zip(index, rng.choices(names, sizes, k=len(index))))
    rows = [
        (book, shelf_by_book[book], *posting)
        for book in index
        for posting in index[book].items()
    ]
    weights_df = create_df(
        spark, rows, "entry_id long, shelf_url string, term string, weight double"
    )
    books_df = create_df(
        spark, shelf_by_book.items(), "entry_id long, shelf_url string"
    )
    InvertedIndex(spark, str(tmp_path)).create(
        weights_df, books_df, "entry_id", ["the"], 4, "shelf_url"
    )

    queries_df = create_df(spark, enumerate(queries), "search_queries")
    top_k_df = best_of_inverted(spark, str(tmp_path), queries_df, k=2)
    shelves = [
        {book: index[book] for book in index if shelf_by_book[book] == name}
        for name in names
    ]
    assert collect_sorted_rows(
        top_k_df, "query_id", "entry_id", "shelf_url", "rank", "score"
    ) == sorted(
        (query_id, book, shelf_by_book[book], rank, pytest.approx(score))
        for query_id, text in enumerate(queries)
        for shelf in shelves
        for rank, (book, score) in enumerate(plain.ranking(shelf, text)[:2], 1)
    )


@pytest.fixture
def reads(monkeypatch):
    """Record the scope of each block a search unpacks and the number of blocks scanned per read."""
    original_read = InvertedIndex.read
    unpacked_scopes = []
    scan_counts = []

    def spy_read(index, selected_blocks):
        postings_df = original_read(index, selected_blocks)
        unpacked_scopes.extend(
            collect_sorted_rows(
                postings_df.select("term", "scope", "block").distinct(), "scope"
            )
        )
        scan_counts.append(count_scanned_rows(postings_df, "weights"))
        return postings_df

    monkeypatch.setattr(InvertedIndex, "read", spy_read)
    return unpacked_scopes, scan_counts


def build_common_and_rare_postings(books_df):
    common_df = books_df.withColumns({"term": lit("common"), "weight": rand(0) / 100})
    return common_df.union(
        books_df.where("entry_id % 20000 = 7").select("*", lit("rare"), lit(1.0))
    )


def test_skips_most_blocks_of_large_shelf_and_reads_small_shelves_once(
    spark, tmp_path, reads
):
    shelf = when(col("id") < 100_000, "large").otherwise(col("id").cast("string"))
    books_df = spark.range(100_050).select(
        col("id").alias("entry_id"), shelf.alias("shelf_url")
    )
    weights_df = build_common_and_rare_postings(books_df)
    InvertedIndex(spark, str(tmp_path)).create(
        weights_df, books_df, "entry_id", [], 4, "shelf_url"
    )

    top_k_df, (unpacked_scopes, scan_counts) = (
        best_of_inverted(spark, str(tmp_path), "rare common", k=1),
        reads,
    )
    assert collect_sorted_rows(top_k_df, "n_matched") == [(1,)] * 49 + [(2,)] * 2
    small_shelf_scopes = sorted(scope for (scope,) in unpacked_scopes if scope)
    assert small_shelf_scopes == sorted([*range(100_000, 100_050), 100_007])
    assert unpacked_scopes.count((0,)) < 20 and sum(scan_counts) < 25_000 / 10


def test_skips_most_blocks_of_common_term(spark, tmp_path, reads):
    books_df = spark.range(200_000).select(col("id").alias("entry_id"))
    weights_df, (unpacked_scopes, scan_counts) = (
        build_common_and_rare_postings(books_df),
        reads,
    )
    InvertedIndex(spark, str(tmp_path)).create(weights_df, books_df, "entry_id", [], 4)

    queries_df = create_df(spark, [(1, "rare common"), (2, "common")], "search_queries")
    top_k_df = best_of_inverted(spark, str(tmp_path), queries_df, k=3)
    assert (
        collect_sorted_rows(top_k_df, "query_id", "n_matched")
        == [(1, 2)] * 3 + [(2, 1)] * 3
    )
    assert len(unpacked_scopes) < 40 and sum(scan_counts) < 50_000 / 10


def test_incomplete_inverted_index_raises(spark, tmp_path):
    with pytest.raises(IndexNotFoundError):
        best_of_inverted(spark, str(tmp_path), "cat")
