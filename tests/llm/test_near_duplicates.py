import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from evenshelf.llm import confirm, forest, near_duplicates, queries, queries_sql
from evenshelf.llm.confirm import Confirmer
from evenshelf.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from evenshelf.llm.shingles import build_shingle_sets
from evenshelf.llm.tiles import Tile, find_similarity_edges
from tests.llm.corpus import (
    MIXED_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
)
from tests.support import (
    assert_tables_equal,
    create_df,
    get_plan_nodes,
    settings,
    collect_sorted_rows,
)


def reference_groups(texts, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i] | shingle_sets[j])
        if (
            union_size
            and 100 * intersection_size >= threshold_percent * union_size
            and labels[i] != labels[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def crowd():
    """Generate variants of one text at varying edit distances, some matching only one other distant variant."""
    original = generate_prose("crowd", 200)
    variants = [replace_random_words(original, seed, seed % 8) for seed in range(120)]
    variants += [
        replace_random_words(variant, 1000 + seed, 2)
        for seed, variant in enumerate(variants[:40])
    ]
    return random.Random(0).sample(variants, len(variants))


def test_groups_match_brute_force_for_edge_cases_chains_and_exact_threshold(spark):
    at_threshold = [make_numbered_words(0, 104), make_numbered_words(0, 89)]
    below_threshold = [make_numbered_words(200, 304), make_numbered_words(200, 288)]
    chain = [
        make_numbered_words(1000 + 6 * step, 1104 + 6 * step) for step in range(25)
    ]
    mixed_case = ["ONE Two\tthree\n", "ÉCOLE", "école"]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        *mixed_case,
        *MIXED_TEXTS,
        replace_random_words(MIXED_TEXTS[-1], 0, 99),
    ]
    groups = collect_sorted_rows(group_near_duplicates(documents(spark, texts), 0.85))
    assert groups == reference_groups(texts, 85)
    assert [row[2] for row in groups[:29]] == [0, 0, 2, 3] + [4] * 25


@pytest.mark.parametrize("percent, block_docs", [(80, 16), (85, 16), (85, 2)])
def test_preserves_connectivity_when_cluster_spans_blocks(spark, percent, block_docs):
    groups = group_near_duplicates(
        documents(spark, crowd()), percent / 100, block_docs=block_docs
    )
    assert collect_sorted_rows(groups) == reference_groups(crowd(), percent)


def test_avoids_pairwise_comparison_between_two_large_similar_clusters(
    spark, monkeypatch
):
    original = generate_prose("version", 400)
    versions = [original, replace_random_words(original, "second", 11)]
    texts = [replace_random_words(versions[seed % 2], seed, 1) for seed in range(600)]
    assignment_counts = []
    link_within = Confirmer._link_within

    def spy_link_within(confirmer, assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return link_within(confirmer, assignments_df, *args)

    monkeypatch.setattr(Confirmer, "_link_within", spy_link_within)
    groups = group_near_duplicates(documents(spark, texts), block_docs=16)
    assert collect_sorted_rows(groups, "doc_id", "component_id") == [
        (key, key % 2) for key in range(600)
    ]
    assert len(assignment_counts) > 1 and sum(assignment_counts) < 6 * len(texts)


def templated_pages(n_pages):
    """Generate pages with 24 three-valued fields. Every tenth page differs from the previous one in six fields."""
    rng, pages, values = random.Random(n_pages), [], []
    for page_index in range(n_pages):
        changed_fields = rng.sample(range(24), 6)
        mutated_values = [
            (value + (field in changed_fields)) % 3
            for field, value in enumerate(values)
        ]
        values = mutated_values if page_index % 10 == 1 else rng.choices(range(3), k=24)
        parts = (
            f"{make_numbered_words(16 * n, 16 * n + 15)} v{values[n]}"
            for n in range(24)
        )
        pages.append(f"{' '.join(parts)} and that is all")
    return pages


def test_groups_templated_pages_with_linear_shuffle_volume(spark, monkeypatch):
    complete_links = Confirmer._complete_links
    shuffle_record_counts = []

    def spy_complete_links(*args):
        edges = complete_links(*args)
        exchanges = (
            node for node in get_plan_nodes(edges) if node.nodeName() == "Exchange"
        )
        text_exchanges = (
            node for node in exchanges if "text#" in node.output().toString()
        )
        shuffle_record_counts.append(
            sum(
                n.metrics().apply("shuffleRecordsWritten").value()
                for n in text_exchanges
            )
        )
        return edges

    monkeypatch.setattr(Confirmer, "_complete_links", spy_complete_links)
    for pages in map(templated_pages, (200, 400)):
        groups = collect_sorted_rows(
            group_near_duplicates(documents(spark, pages), 0.85, block_docs=8)
        )
        assert groups == reference_groups(pages, 85)
        assert sum(not is_kept for *_, is_kept in groups) >= len(pages) / 10
    assert 0 < shuffle_record_counts[1] <= 2.1 * shuffle_record_counts[0]


def reference_template_components(pages, min_matching_fields):
    """Return the lowest page index in each page's connected component, linking pages with enough matching fields."""
    values = np.array([re.findall(r"\bv([0-2])", page) for page in pages], int)
    adjacency = (values[:, None] == values).sum(axis=2) >= min_matching_fields
    labels = np.arange(len(pages))
    while (
        (min_labels := np.where(adjacency, labels, len(pages)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return labels.tolist()


def test_preserves_connectivity_when_cluster_outliers_span_many_tiles(spark):
    pages = templated_pages(600)
    groups = group_near_duplicates(documents(spark, pages), 0.8, block_docs=1)
    expected = list(enumerate(reference_template_components(pages, 16)))
    assert collect_sorted_rows(groups, "doc_id", "component_id") == expected


def test_keeps_lowest_id_per_group_when_cluster_spans_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "Confirmer", lambda *args: Confirmer(*args[:2], 1)
    )
    pages = templated_pages(600)
    deduplicated_df = drop_near_duplicates(documents(spark, pages), 0.8)
    assert [key for (key,) in collect_sorted_rows(deduplicated_df, "doc_id")] == sorted(
        {*reference_template_components(pages, 16)}
    )


@pytest.mark.parametrize("few_lanes", [0, 10**9])
def test_pregrouping_outliers_does_not_change_result(spark, monkeypatch, few_lanes):
    link_nearest, calls = Confirmer._link_nearest, []

    def spy_link_nearest(*args):
        calls.append(args)
        return link_nearest(*args)

    monkeypatch.setattr(Confirmer, "_link_nearest", spy_link_nearest)
    monkeypatch.setattr(confirm, "_FEW_LANES", few_lanes)
    pages = templated_pages(600)
    deduplicated_df = drop_near_duplicates(documents(spark, pages), 0.8)
    assert [key for (key,) in collect_sorted_rows(deduplicated_df, "doc_id")] == sorted(
        {*reference_template_components(pages, 16)}
    )
    assert bool(calls) == (few_lanes == 0)


def test_tiles_count_both_common_and_rare_shingles_exactly():
    def make_tile(id_offset, get_suffix_length):
        suffixes = (
            make_numbered_words(1000 * n, 1000 * n + get_suffix_length(n))
            for n in range(1, 41)
        )
        shingle_sets = build_shingle_sets(
            pa.array([f"{make_numbered_words(0, 50)} {suffix}" for suffix in suffixes]),
            5,
        )
        return Tile.unpack(Tile.of(np.arange(1, 41) + id_offset, shingle_sets).pack())

    full_tile = make_tile(0, lambda n: 54)
    truncated_tile = make_tile(100, lambda n: 38 + n % 2)
    edges = find_similarity_edges(full_tile, truncated_tile, Fraction(85, 100))
    assert edges.to_pylist() == [
        {"source": 100 + n, "target": n} for n in range(1, 41, 2)
    ]


def test_finds_pairs_across_range_partitions_with_and_without_broadcast(
    spark, either_plan
):
    texts = [
        generate_prose(0, 200),
        generate_prose(1, 200),
        replace_random_words(generate_prose(0, 200), 0, 1),
        None,
    ]
    single_row_partition_conf = {
        "spark.sql.shuffle.partitions": "48",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, single_row_partition_conf):
        assert collect_sorted_rows(
            group_near_duplicates(documents(spark, texts))
        ) == reference_groups(texts, 80)


def test_neighbour_search_descends_deeper_in_dense_regions():
    def find_pairs(paths):
        padded = np.array(
            [[0, *path, *range(forest.MAX_DEPTH - len(path))] for path in paths]
        )
        return set(
            zip(
                *(
                    indices.tolist()
                    for indices in forest.find_neighbour_pairs(padded)[:2]
                )
            )
        )

    sparse_paths = [(1, 1, label) for label in range(4)]
    assert find_pairs([*sparse_paths, (1, 2, 0)]) == set(combinations(range(4), 2))
    dense_paths = [(1, 1, region, label) for region in range(100) for label in range(3)]
    same_leaf_pairs = {(start, start + 2) for start in range(0, 300, 3)}
    assert (
        find_pairs(dense_paths)
        == {(row, row + 1) for row in range(299)} | same_leaf_pairs
    )


def test_keeps_one_unmodified_row_per_group(spark):
    text_a = generate_prose(0, 200)
    text_b = generate_prose(1, 200)
    rows = [
        (5, text_a, "a"),
        (5, text_a, "a"),
        (9, replace_random_words(text_a, 0, 1), "b"),
        (3, text_b, None),
    ]
    rows += [
        (None, text_b, "c"),
        (4, None, "d"),
        (6, None, "e"),
        *[(7, text_b, "f")] * 2,
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, "doc_id long, text string, kept string")
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (None, "c"),
        (3, None),
        (4, "d"),
        (5, "a"),
        (6, "e"),
    ]


def test_report_matches_reference_sql(spark, corpus_dir, stated):
    groups = queries.duplicate_groups(spark, corpus_dir).toArrow()
    assert_tables_equal(groups, stated(queries_sql.DUPLICATE_GROUPS))
