import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from evenshelf.llm.hard_negatives import BLOCK_COMPONENTS, mine_hard_negatives
from evenshelf.llm.residues import ResidueSystem
from tests.support import create_df, get_executed_plan, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"


def mine_brute_force(rows, is_anchor, n_positives=5, n_negatives=3):
    valid_rows = {
        key: (label, [math.floor(256 * x) for x in vector])
        for key, vector, label in rows
        if None not in (key, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor in filter(is_anchor, valid_rows):
        label, anchor_vector = valid_rows[anchor]
        scores = {
            key: sum(a * b for a, b in zip(anchor_vector, vector))
            for key, (_, vector) in valid_rows.items()
        }
        ranked = sorted(
            valid_rows.keys() - {anchor}, key=lambda key: (-scores[key], key)
        )
        for positive in [key for key in ranked if valid_rows[key][0] == label][
            :n_positives
        ]:
            negatives = [
                key
                for key in ranked
                if valid_rows[key][0] != label
                and 50 * scores[positive] <= 100 * scores[key] <= 95 * scores[positive]
            ]
            for rank, negative in enumerate(negatives[:n_negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def generate_random_rows(n_rows, draw, width=6):
    rng = random.Random(n_rows)
    keys = range(-9, n_rows - 9)
    return [
        (key, [draw(rng) for _ in range(width)], rng.choice("aaabcd")) for key in keys
    ]


@settings(deadline=None)
@given(st.integers(0, 2**32), st.sampled_from([0, 1, 7, 64, 2500]), st.integers(0, 25))
def test_residue_system_computes_exact_signed_inner_products(seed, width, n_bits):
    limit = 2**n_bits
    left, right = np.random.default_rng(seed).integers(-limit, limit + 1, (2, 4, width))
    left[0], right[0], right[1] = limit, limit, -limit
    system = ResidueSystem.covering(width * limit**2)
    products = system.inner_products(system.encode(left), system.encode(right))
    assert products.tolist() == (left.astype(object) @ right.astype(object).T).tolist()


def test_largest_residues_sum_without_precision_loss():
    system = ResidueSystem.covering(125**2 * 5001)
    worst_case = np.full((1, 5001), 125)
    assert (
        system.inner_products(system.encode(worst_case), system.encode(-worst_case))
        == -(125**2) * 5001
    )


@pytest.mark.parametrize(
    "block_components", [BLOCK_COMPONENTS, 60], ids=["large", "tiny"]
)
@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.gauss(0, 1),
        lambda rng: rng.choice([-1, 0, 1, 2]) / 256,
        lambda rng: rng.uniform(-4e6, 4e6),
    ],
    ids=["ordinary", "many_ties", "beyond_doubles"],
)
def test_triplets_match_brute_force_search(spark, draw, block_components):
    rows = generate_random_rows(90, draw)
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    triplets_df = mine_hard_negatives(
        embeddings_df, col("vec_id") % 3 == 0, block_components=block_components
    )
    expected = sorted(mine_brute_force(rows, lambda key: key % 3 == 0))
    assert collect_sorted_rows(triplets_df) == expected and len(expected) > 200


def test_skips_invalid_rows_and_deduplicates_input(spark, either_plan):
    rows = generate_random_rows(30, lambda rng: rng.random(), width=3)
    rows += [
        *rows[:5],
        (None, [1.0, 1.0, 1.0], "a"),
        (100, None, "a"),
        (101, [1.0, 1.0, 1.0], None),
        *(
            (n, [1.0, x], "a")
            for n, x in enumerate([None, math.nan, math.inf, -math.inf], 102)
        ),
        (110, [], "a"),
        (111, [0.9], "b"),
        (112, [0.5, 0.5, 0.5, 9.0], "c"),
        (113, [-1.0, -1.0, -1.0], "d"),
        (114, [1.0, 1.0, 1.0], "alone"),
    ]
    colliding_columns = dict.fromkeys(
        ["vector", "rank", "score", "is_anchor", "tile", "width"], lit(7)
    )
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        colliding_columns
    )
    triplets_df = mine_hard_negatives(
        embeddings_df, lit(True), n_positives=7, n_negatives=2
    )
    assert collect_sorted_rows(triplets_df) == sorted(
        mine_brute_force(rows, lambda _: True, 7, 2)
    )
    assert "Cartesian" not in get_executed_plan(
        triplets_df
    ) and "NestedLoop" not in get_executed_plan(triplets_df)


def test_negative_score_bounds_are_inclusive(spark):
    scores = {1: 200, 2: 191, 3: 190, 4: 100, 5: 99}
    rows = [
        (key, [score / 256], "a" if key < 2 else "b") for key, score in scores.items()
    ]
    embeddings_df = create_df(spark, [(0, [1 / 256], "a"), *rows], EMBEDDINGS_SCHEMA)
    assert collect_sorted_rows(
        mine_hard_negatives(embeddings_df, col("vec_id") == 0)
    ) == [(0, 1, 1, 3, 200, 190), (0, 1, 2, 4, 200, 100)]


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a")], [(0, [], "a")], [(0, None, None)]]
)
def test_returns_no_triplets_without_pairs(spark, rows):
    assert (
        mine_hard_negatives(
            create_df(spark, rows, EMBEDDINGS_SCHEMA), col("vec_id") == 0
        ).collect()
        == []
    )


@pytest.mark.parametrize("component", [2e7, -1e308])
def test_rejects_scores_that_overflow_int64(spark, component):
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(
            create_df(spark, [(0, [component], "a")], EMBEDDINGS_SCHEMA), lit(True)
        )
