import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc, floor, lit
from xxhash import xxh3_64_intdigest

from evenshelf import limits
from evenshelf.llm.fingerprints import (
    SUBSET_FRACTIONS,
    fit_lexicon,
    fingerprint_similarity,
    with_similarity_to_next,
)
from evenshelf.llm.hashing import mix64
from tests.llm.corpus import (
    MIXED_TEXTS,
    collect_sorted,
    documents,
    replace_random_words,
    generate_prose,
)
from tests.support import create_df, get_executed_plan, settings, collect_sorted_rows

CORPUS = [generate_prose(seed, 150) for seed in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(documents(spark, CORPUS))


def extract_terms(text):
    return set(re.findall("[a-z0-9]+", text.lower()))


def reference_lexicon():
    frequencies = Counter(term for text in CORPUS for term in extract_terms(text))
    return {
        term
        for term, doc_freq in frequencies.items()
        if 200**0.2 <= doc_freq <= 200**0.8
    }


def compute_fingerprints(spark, lexicon, texts):
    return [
        row.fingerprint
        for row in collect_sorted(lexicon.fingerprint(documents(spark, texts)))
    ]


def compute_similarities(spark, pairs):
    rows = [(index, *pair) for index, pair in enumerate(pairs)]
    pairs_df = create_df(spark, rows, "place int, one array<long>, other array<long>")
    return [
        row[1]
        for row in collect_sorted(
            pairs_df.select("place", fingerprint_similarity(col("one"), col("other")))
        )
    ]


def test_lexicon_keeps_terms_within_document_frequency_bounds(lexicon):
    assert lexicon.n_terms == len(reference_lexicon()) > 1000
    assert "the" not in reference_lexicon()


def test_first_signatures_match_iff_lexicon_terms_match(spark, lexicon):
    words = CORPUS[0].split()
    shuffled = " ".join(random.Random(0).sample(words, len(words)))
    texts = [
        *CORPUS[:5],
        shuffled.upper(),
        f"{CORPUS[0]} the mistyyped",
        replace_random_words(CORPUS[0], 0, 20),
    ]
    signatures = [
        fingerprint[0] for fingerprint in compute_fingerprints(spark, lexicon, texts)
    ]
    term_sets = [extract_terms(text) & reference_lexicon() for text in texts]
    assert [signatures.index(value) for value in signatures] == [0, 1, 2, 3, 4, 0, 0, 7]
    assert [term_sets.index(terms) for terms in term_sets] == [0, 1, 2, 3, 4, 0, 0, 7]


def test_similarity_decreases_as_texts_diverge(spark, lexicon):
    texts = CORPUS[:40]
    spliced_texts = [
        text[:500] + other_text[500:] for text, other_text in zip(texts, CORPUS[40:])
    ]
    fingerprints = compute_fingerprints(spark, lexicon, texts)
    means = [
        sum(
            compute_similarities(
                spark,
                zip(fingerprints, compute_fingerprints(spark, lexicon, other_texts)),
            )
        )
        / 40
        for other_texts in (
            texts,
            [replace_random_words(text, 1, 3) for text in texts],
            spliced_texts,
            CORPUS[80:120],
        )
    ]
    assert means[0] == 1 and means[1] > 0.5 > means[2] > 3 * means[3]


def test_ignores_out_of_lexicon_words_even_in_short_texts(spark, lexicon):
    texts = [" ".join(sorted(reference_lexicon())[:n_terms]) for n_terms in range(8)]
    fingerprints = compute_fingerprints(spark, lexicon, [*texts, None])
    assert fingerprints[:-1] == compute_fingerprints(
        spark, lexicon, [f"the {text} xq yq" for text in texts]
    )
    assert len(set(map(tuple, fingerprints))) == 8 and not any(fingerprints[-1])
    assert compute_similarities(
        spark, [(fingerprints[-1], fingerprints[0]), (fingerprints[0], fingerprints[1])]
    ) == [1, 0]


def test_signatures_and_similarities_match_set_based_reference(spark, lexicon):
    def sample_subsets(text):
        hashes = sorted(
            xxh3_64_intdigest(term.encode())
            for term in extract_terms(text) & lexicon_terms
        )
        for seed, fraction in enumerate(SUBSET_FRACTIONS):
            draws = mix64(np.array(hashes, np.uint64), seed).tolist()
            yield [
                value for value, draw in zip(hashes, draws) if draw <= fraction * 2**64
            ]

    def compute_signature(subset):
        return (
            xxh3_64_intdigest(struct.pack(f"={len(subset)}Q", *subset)) if subset else 0
        )

    lexicon_terms = reference_lexicon()
    texts = [CORPUS[0], replace_random_words(CORPUS[0], 0, 10)]
    fingerprints = compute_fingerprints(spark, lexicon, texts)
    for fingerprint, text in zip(fingerprints, texts):
        assert [value % 2**64 for value in fingerprint] == list(
            map(compute_signature, sample_subsets(text))
        )
    matches = [
        left == right
        for left, right in zip(*map(sample_subsets, texts))
        if left or right
    ]
    assert compute_similarities(spark, [fingerprints]) == [sum(matches) / len(matches)]


def test_fingerprints_are_unchanged_when_lexicon_exceeds_broadcast_limit(
    spark, lexicon
):
    texts = [*MIXED_TEXTS, *CORPUS[:20]]
    with settings(spark, {limits.MAX_BROADCAST_BYTES_KEY: "0"}):
        join_fingerprints = compute_fingerprints(spark, lexicon, texts)
    assert join_fingerprints == compute_fingerprints(spark, lexicon, texts)


def test_preserves_duplicates_and_texts_without_terms_across_batches(spark, lexicon):
    texts = [*[CORPUS[0]] * 40, *["", None, "the xq"] * 10, *CORPUS[:20]]
    small_batch_conf = {
        limits.MAX_BROADCAST_BYTES_KEY: "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with settings(spark, small_batch_conf):
        join_fingerprints = compute_fingerprints(spark, lexicon, texts)
    assert join_fingerprints == compute_fingerprints(spark, lexicon, texts)


def test_compares_adjacent_rows_across_batches_without_shuffle(spark):
    signatures = array(lit(1), floor(col("id") / 3) + 1)
    fingerprints_df = spark.range(0, 10, 1, 2).select(
        "id", signatures.alias("fingerprint")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        result_df = with_similarity_to_next(fingerprints_df, [desc("id")])
        similarities = [
            similarity
            for _, similarity in collect_sorted_rows(result_df, "id", "near_next")
        ]
    assert similarities == [None, 1.0, 1.0, 0.5, 1.0, None, 0.5, 1.0, 1.0, 0.5]
    assert "Exchange" not in get_executed_plan(result_df)
    assert with_similarity_to_next(fingerprints_df.limit(0), ["id"]).collect() == []
