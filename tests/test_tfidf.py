import math
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, spark_partition_id

from evenshelf import limits
from evenshelf.operators import postings, search, tfidf
from evenshelf.scratch import materialize
from evenshelf.sources import index_store
from evenshelf.sources.inverted_index import read_postings, write_posting_blocks
from tests import plain
from tests.support import (
    get_exchanged_columns,
    executed_plans,
    create_df,
    get_plan_nodes,
    get_executed_plan,
    settings,
    collect_sorted_rows,
)

EXAMPLE_BOOKS = [
    ("g1", 1, "The cat sat; the CAT ran."),
    ("g1", 2, "A dog sat."),
    ("g1", 3, "Bird"),
    ("g1", 4, "the and of"),
    ("g2", 5, "cat cat fish"),
    ("g3", 6, "dog cat"),
    ("g3", 7, "dog"),
]
QUERIES = ["the cat cat dog", "every", "every w1", "w2 w2 w3", "", None]
TOP_K_TERMS = 3


def generate_random_books():
    """Generate books that all contain "every", so it has a negative weight and is pruned first."""
    rng = random.Random(9)
    shelves = ["hot"] * 25 + ["pair"] * 2 + ["single"]
    words = [f"w{i}" for i in range(12)]
    return [
        (
            shelf,
            key,
            " ".join(
                ["every", *rng.choices(words, k=1 if key < 6 else rng.randrange(7))]
            ),
        )
        for key, shelf in enumerate(shelves)
    ]


def build_term_counts(spark, books):
    texts = create_df(spark, books, "shelf string, entry_id long, body string")
    return materialize(tfidf.count_terms(texts, "body"))


def create_searches(spark, queries):
    return search.Searches.of(create_df(spark, enumerate(queries), "search_queries"))


def group_by_shelf(books):
    return {
        shelf: {key: body for book_shelf, key, body in books if book_shelf == shelf}
        for shelf, _, _ in books
    }


def expected_index_rows(index):
    return sorted(
        (key, rank, term, pytest.approx(weight))
        for key, weights in index.items()
        for rank, (term, weight) in enumerate(weights.items(), 1)
    )


def test_tf_idf_within_groups_matches_worked_example(spark):
    index = tfidf.tf_idf_within_groups(
        build_term_counts(spark, EXAMPLE_BOOKS), "entry_id", "shelf"
    )
    assert collect_sorted_rows(
        index, "entry_id", "rank", "term", F.round("weight", 6)
    ) == [
        (1, 1, "cat", 0.346574),
        (1, 2, "ran", 0.173287),
        (1, 3, "sat", 0.071921),
        (2, 1, "dog", 0.346574),
        (2, 2, "sat", 0.143841),
        (3, 1, "bird", 0.693147),
        (5, 1, "fish", -0.231049),
        (5, 2, "cat", -0.462098),
        (6, 1, "cat", 0.0),
        (6, 2, "dog", -0.202733),
        (7, 1, "dog", -0.405465),
    ]


def test_tf_idf_within_small_groups_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(
        tfidf.tf_idf_within_groups(
            build_term_counts(spark, EXAMPLE_BOOKS), "entry_id", "shelf"
        )
    )
    assert plan.count("- Exchange ") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_tf_idf_within_groups_matches_reference(spark, either_plan):
    books = [
        *generate_random_books(),
        (None, 98, "no shelf at all here"),
        (None, 99, None),
    ]
    term_counts = build_term_counts(spark, books)
    index = tfidf.tf_idf_within_groups(term_counts, "entry_id", "shelf", TOP_K_TERMS)
    expected = {}
    for texts in group_by_shelf(books).values():
        expected |= plain.tf_idf(texts, TOP_K_TERMS)
    assert collect_sorted_rows(
        index, "entry_id", "rank", "term", "weight"
    ) == expected_index_rows(expected)

    term_filter = create_df(spark, [("every",), ("w3",)], "term string")
    filtered_index = tfidf.tf_idf_within_groups(
        term_counts, "entry_id", "shelf", TOP_K_TERMS, term_filter
    )
    assert collect_sorted_rows(filtered_index) == collect_sorted_rows(
        index.where("term IN ('every', 'w3')").drop("rank")
    )


@pytest.mark.parametrize("group_rows", ["1", "100"])
def test_long_group_keys_increase_partition_count(spark, group_rows):
    def compute_weights(prefix):
        term_counts = build_term_counts(
            spark, [(f"{prefix}{key}", key, "cat sat cat") for key in range(3000)]
        )
        low_limits = {
            limits.MAX_SORT_BYTES_KEY: "200000",
            limits.MAX_GROUP_ROWS_KEY: group_rows,
        }
        with settings(spark, low_limits):
            return tfidf.tf_idf_within_groups(term_counts, "entry_id", "shelf").drop(
                "shelf"
            )

    long_key_weights = materialize(compute_weights("s" * 1000))
    assert max(
        collect_sorted_rows(
            long_key_weights.groupBy(spark_partition_id()).count(), "count"
        )
    ) <= (250,)
    assert collect_sorted_rows(long_key_weights) == collect_sorted_rows(
        compute_weights("s")
    )


def test_group_within_row_limit_is_split_when_over_sort_byte_limit(spark):
    term_counts = build_term_counts(
        spark, [("hot", key, f"cat w{key % 7}") for key in range(1000)]
    )
    with settings(spark, {limits.MAX_SORT_BYTES_KEY: "50000"}):
        index = materialize(
            tfidf.tf_idf_within_groups(term_counts, "entry_id", "shelf")
        )
    assert max(
        collect_sorted_rows(index.groupBy(spark_partition_id()).count(), "count")
    ) <= (500,)
    assert collect_sorted_rows(index) == collect_sorted_rows(
        tfidf.tf_idf_within_groups(term_counts, "entry_id", "shelf")
    )


def test_merge_bags_sums_counts_and_keeps_empty_and_null_groups(spark, either_plan):
    books = [
        *generate_random_books(),
        (None, 97, "x x"),
        (None, 98, None),
        ("termless", 99, "the"),
    ]
    counts = Counter(
        (shelf, term) for shelf, _, body in books for term in plain.terms(body)
    )
    empty_doc_counts = {
        (shelf, None): 0 for shelf, _, body in books if not plain.terms(body)
    }
    merged = collect_sorted_rows(
        tfidf.merge_bags(build_term_counts(spark, books), "shelf")
    )
    assert Counter(merged) == Counter(
        (*key, n) for key, n in {**counts, **empty_doc_counts}.items()
    )
    assert tfidf.merge_bags(build_term_counts(spark, []), "shelf").isEmpty()


def test_merge_bags_does_not_shuffle_term_rows_for_small_groups(spark):
    with executed_plans(spark) as plans:
        tfidf.merge_bags(build_term_counts(spark, EXAMPLE_BOOKS), "shelf").collect()
    assert "shelf" in get_exchanged_columns(
        plans
    ) and "term" not in get_exchanged_columns(plans)


def test_corpus_weights_with_and_without_ranks(spark, either_plan):
    books = generate_random_books()
    term_counts = build_term_counts(spark, books)
    ranked = tfidf.tf_idf(term_counts, "entry_id", TOP_K_TERMS, ranked=True)
    expected = plain.tf_idf({key: body for _, key, body in books}, TOP_K_TERMS)
    assert collect_sorted_rows(
        ranked, "entry_id", "rank", "term", "weight"
    ) == expected_index_rows(expected)
    assert collect_sorted_rows(
        tfidf.tf_idf(term_counts, "entry_id", TOP_K_TERMS)
    ) == collect_sorted_rows(ranked.drop("rank"))


def test_tf_idf_across_groups_matches_concatenated_texts(spark, either_plan):
    books = [*generate_random_books(), ("termless", 99, None)]
    index = tfidf.tf_idf_across_groups(
        tfidf.merge_bags(build_term_counts(spark, books), "shelf"), "shelf", TOP_K_TERMS
    )
    shelf_texts = {
        shelf: " ".join(filter(None, texts.values()))
        for shelf, texts in group_by_shelf(books).items()
    }
    assert collect_sorted_rows(
        index, "shelf", "rank", "term", "weight"
    ) == expected_index_rows(plain.tf_idf(shelf_texts, TOP_K_TERMS))


def test_tf_idf_across_small_groups_sorts_once(spark):
    counts = tfidf.merge_bags(build_term_counts(spark, EXAMPLE_BOOKS), "shelf")
    assert (
        get_executed_plan(tfidf.tf_idf_across_groups(counts, "shelf")).count(" Sort [")
        == 1
    )


def test_l2_normalize_preserves_signs_and_zero_vectors(spark):
    index = create_df(
        spark,
        [(1, "a", 3.0), (1, "b", -4.0), (2, "a", 0.0)],
        "key int, term string, weight double",
    )
    assert collect_sorted_rows(tfidf.l2_normalize(index, "key")) == [
        (1, "a", 0.6),
        (1, "b", -0.8),
        (2, "a", 0.0),
    ]


def test_apply_tf_idf_uses_saved_vocabulary_for_new_texts(spark, tmp_path):
    training_df = create_df(spark, [("cat",), ("cat dog",), (None,)], "body string")
    index_store.write_vocabulary(
        tfidf.fit_vocabulary(training_df, "body"), str(tmp_path)
    )
    term_counts = build_term_counts(spark, [("s", 1, "cat bird")])
    weights = tfidf.apply_tf_idf(
        term_counts, "entry_id", index_store.read_vocabulary(spark, str(tmp_path))
    )
    assert collect_sorted_rows(weights) == [
        (1, "bird", 0, pytest.approx(math.log(3) / 2)),
        (1, "cat", 2, 0.0),
    ]
    assert tfidf.apply_tf_idf(
        term_counts, "entry_id", tfidf.fit_vocabulary(training_df.limit(0), "body")
    ).isEmpty()


def test_records_round_trip_and_overwrite_only_with_replace(spark, tmp_path):
    document_rows = [(1, "s", 'two\r\n"lines"'), (2, "", None)]
    documents = create_df(
        spark, document_rows, "entry_id long, shelf_url string, title string"
    )
    weights = create_df(
        spark,
        [(1, "a", "s", -1e-300, 2), (1, "b", "s", 0.1 + 0.2, 1)],
        index_store.WEIGHTS_SCHEMA,
    )
    path = f"{tmp_path}/records"
    index_store.write_records(documents, weights, path)
    first, second = collect_sorted_rows(index_store.read_records(spark, path))
    assert first[:3] == (1, "s", 'two\r\n"lines"')
    assert first[3] == {"b": 0.1 + 0.2, "a": -1e-300}
    assert second == (2, "", None, {})

    with pytest.raises(AnalysisException, match="already exists"):
        index_store.write_records(documents, weights, path)
    index_store.write_records(
        documents.where("entry_id = 2"), weights, path, replace=True
    )
    assert collect_sorted_rows(index_store.read_records(spark, path)) == [second]


@pytest.mark.parametrize(
    "write", [index_store.write_records, index_store.write_shelf_records]
)
def test_large_record_writes_are_split_across_partitions(spark, tmp_path, write):
    term_counts = build_term_counts(
        spark, [(f"s{key}", key, "cat sat cat") for key in range(300)]
    )
    weights = materialize(tfidf.tf_idf_within_groups(term_counts, "entry_id", "shelf"))
    metadata_cols = {"shelf_url": col("shelf"), "title": lit("t")}
    with settings(spark, {limits.MAX_TASK_ROWS_KEY: "16"}):
        write(
            term_counts.withColumns(metadata_cols),
            weights.withColumns(metadata_cols),
            f"{tmp_path}/records",
        )
    lines_per_file = [
        part_file.read_text().splitlines()
        for part_file in tmp_path.glob("records/part-*")
    ]
    assert sum(map(len, lines_per_file)) == 300 and max(map(len, lines_per_file)) <= 20
    expected = pytest.approx(plain.tf_idf({0: "cat sat cat"})[0])
    records = index_store.read_records(spark, f"{tmp_path}/records").collect()
    assert all(record.weights == expected for record in records)


def test_hot_term_postings_are_split_into_blocks(spark, tmp_path, either_plan):
    rows = [("hot", key * key, key / 2) for key in range(21)] + [("rare", 5, -1.0)]
    index = create_df(spark, rows[::-1], "term string, entry_id long, weight double")
    path = f"{tmp_path}/blocks"
    blocks = write_posting_blocks(
        postings.build_posting_blocks(index, block_size=8), path
    )
    assert collect_sorted_rows(blocks.drop("entry_ids", "weights")) == [
        ("hot", 0, 8, 0, 49, 3.5),
        ("hot", 1, 8, 64, 225, 7.5),
        ("hot", 2, 5, 256, 400, 10.0),
        ("rare", 0, 1, 5, 5, -1.0),
    ]
    loaded_postings = read_postings(spark, path, index.where("term = 'hot'"))
    assert collect_sorted_rows(loaded_postings) == rows[:-1]


def test_read_postings_prunes_blocks_for_small_and_large_term_sets(spark, tmp_path):
    index = spark.range(60_000).selectExpr(
        "'t' || id AS term", "id AS entry_id", "1D AS weight"
    )
    write_posting_blocks(postings.build_posting_blocks(index), f"{tmp_path}/blocks")

    def measure_scan_fraction(n_terms):
        terms = index.where(f"entry_id < {n_terms}")
        postings_df = read_postings(spark, f"{tmp_path}/blocks", terms)
        [scan] = [
            node
            for node in get_plan_nodes(postings_df)
            if node.nodeName().startswith("Scan parquet")
        ]
        assert postings_df.count() == n_terms
        return scan.metrics().apply("numOutputRows").value() / 60_000

    assert (
        measure_scan_fraction(1) < 0.01
        and measure_scan_fraction(100) < 0.3
        and measure_scan_fraction(1001) < 1
    )


@pytest.mark.parametrize("copies", [1, 100])
def test_scores_all_documents_for_small_and_large_query_batches(
    spark, either_plan, copies
):
    term_counts = build_term_counts(spark, EXAMPLE_BOOKS)
    queries = QUERIES * copies
    index = tfidf.tf_idf(term_counts, "entry_id")
    scores = search.score_all_documents(
        index,
        term_counts.select("entry_id"),
        create_searches(spark, queries),
        "entry_id",
    )
    weights = plain.tf_idf({key: body for _, key, body in EXAMPLE_BOOKS})
    assert collect_sorted_rows(scores, "query_id", "entry_id", "score") == sorted(
        (query_id, key, pytest.approx(score))
        for query_id, text in enumerate(queries)
        for key, score in plain.ranking(weights, text)
    )


def expected_top_k_rows(texts, k):
    weights = plain.tf_idf(texts, TOP_K_TERMS)
    return [
        (query_id, key, rank, pytest.approx(score))
        for query_id, text in enumerate(QUERIES)
        for rank, (key, score) in enumerate(plain.ranking(weights, text)[:k], 1)
    ]


def test_unmatched_document_with_higher_id_outranks_negative_scores(spark, either_plan):
    books = generate_random_books()
    term_counts = build_term_counts(spark, books)
    index = tfidf.tf_idf(term_counts, "entry_id", TOP_K_TERMS)
    top_k_df = search.search_top_k(
        index, term_counts, create_searches(spark, QUERIES), "entry_id", 2
    )
    expected = expected_top_k_rows({key: body for _, key, body in books}, 2)
    assert all(
        key >= 6 for query_id, key, _, _ in expected if QUERIES[query_id] == "every"
    )
    assert collect_sorted_rows(
        top_k_df, "query_id", "entry_id", "rank", "score"
    ) == sorted(expected)


def test_search_top_k_per_group_matches_reference(spark, either_plan):
    books = [*generate_random_books(), ("termless", 99, None)]
    term_counts = build_term_counts(spark, books)
    index = tfidf.tf_idf_within_groups(term_counts, "entry_id", "shelf", TOP_K_TERMS)
    top_k_df = search.search_top_k_per_group(
        index, term_counts, create_searches(spark, QUERIES), "entry_id", "shelf", 2
    )
    expected = [
        row
        for texts in group_by_shelf(books).values()
        for row in expected_top_k_rows(texts, 2)
    ]
    assert collect_sorted_rows(
        top_k_df, "query_id", "entry_id", "rank", "score"
    ) == sorted(expected)


def test_unmatched_groups_are_not_shuffled_per_query(spark, either_plan):
    books = [(f"s{key}" if key else None, key, f"w{key}") for key in range(200)]
    term_counts = build_term_counts(spark, books)
    documents = term_counts.withColumn("title", concat(lit("Book "), "entry_id"))
    index = term_counts.select("shelf", "entry_id", explode("terms").alias("term"))
    searches = create_searches(spark, [f"w{i}" for i in range(300)])
    index = index.withColumn("weight", lit(1.0))
    top_k_df = search.search_top_k_per_group(
        index, documents, searches, "entry_id", "shelf", carry=["title"]
    )

    exchanges = [
        node for node in get_plan_nodes(top_k_df) if node.nodeName() == "Exchange"
    ]
    assert (
        max(node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges)
        <= 400
    )
    assert collect_sorted_rows(
        top_k_df, "query_id", "entry_id", "shelf", "title", "rank", "score"
    ) == [
        (query_id, key, shelf, f"Book {key}", 1, float(query_id == key))
        for query_id in range(300)
        for shelf, key, _ in books
    ]


def test_write_posting_blocks_evaluates_input_once(spark, tmp_path):
    rows = [(key, f"w{key % 20}", 1.0) for key in range(100)]
    index = create_df(spark, rows, "entry_id long, term string, weight double")
    blocks = postings.build_posting_blocks(index)
    n_built = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_built.add(len(batch))
            yield batch

    saved_blocks = write_posting_blocks(
        blocks.mapInArrow(count_rows, blocks.schema), f"{tmp_path}/blocks"
    )
    assert saved_blocks.count() == n_built.value == 20
