import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from evenshelf.functions import text
from evenshelf.operators.tfidf import count_terms
from evenshelf.sources.rules import TextRules
from tests import plain
from tests.support import (
    evaluate_column_function,
    create_df,
    get_executed_plan,
    collect_sorted_rows,
)

RULES = TextRules(start_markers=("START", "BOTH"), end_markers=("END", "BOTH"))


def test_tokenize_extracts_ascii_tokens_before_lowercasing(spark):
    texts = [
        "The Café's naïve_cat, 42!",
        "\N{KELVIN SIGN}elvin İzmir",
        "",
        " .. ",
        None,
    ]
    assert evaluate_column_function(spark, text.tokenize, texts) == [
        ["the", "caf", "s", "na", "ve_cat", "42"],
        ["elvin", "zmir"],
        [],
        [],
        [],
    ]


def test_extract_terms_preserves_order_and_duplicates(spark):
    assert evaluate_column_function(
        spark, text.extract_terms, ["The cat and THE dog, cat"]
    ) == [["cat", "dog", "cat"]]
    assert evaluate_column_function(
        spark, lambda col: text.extract_terms(col, ()), ["The"]
    ) == [["the"]]


def test_term_bag_counts_every_term(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["x", "Y", "z9", "the", "é"], k=size))
        for size in range(40)
    ]
    bags = evaluate_column_function(
        spark, lambda col: text.term_bag(text.extract_terms(col)), texts
    )
    for body, bag in zip(texts, bags):
        expected_counts = Counter(plain.terms(body))
        assert list(zip(bag.terms, bag.counts)) == sorted(expected_counts.items())
        assert bag.n_terms == expected_counts.total()


def test_batched_term_counts_match_per_row_counts(spark, monkeypatch):
    monkeypatch.setattr("evenshelf.functions.bags._BYTES_AT_ONCE", 50)
    # Synthetic texts that deliberately include invalid UTF-8 bytes.
    rng = random.Random(2)
    text_fragments = ["The ", "a", "Z", "_9", " ", "é", "İ", "\N{KELVIN SIGN}"]
    byte_fragments = [
        *map(str.encode, text_fragments),
        b"\xe2",
        b"\xf0\x9f",
        b"\0",
        b"\r\n",
    ]
    bodies = [
        None,
        b"long" * 99,
        *(b"".join(rng.choices(byte_fragments, k=n % 40)) for n in range(400)),
    ]
    raw_df = create_df(spark, enumerate(bodies), "key int, body binary")
    texts_df = raw_df.withColumn("body", F.col("body").cast("string"))
    expected_df = texts_df.select(
        "key", text.term_bag(text.extract_terms(F.col("body"))).alias("bag")
    )
    assert collect_sorted_rows(count_terms(texts_df, "body")) == collect_sorted_rows(
        expected_df, "key", "bag.*"
    )
    assert "lambdafunction" not in get_executed_plan(count_terms(texts_df, "body"))


def test_strip_extracts_body_between_markers(spark):
    expected_by_input = {
        b"head\nSTART x\none\ntwo\nEND x\ntail": "one two",
        b"one\ntwo": "",
        b"START\r\none\r\ntwo\r\n": "one two",
        b"START\nSTART again\none\nEND": "START again one",
        b"END\nSTART\none": "one",
        b"START\none\n\ntwo\nEND": "one  two",
        b"x START\none": "",
        b"BOTH\none\nBOTH\ntwo": "one",
        None: None,
    }
    assert [
        row.body
        for row in evaluate_column_function(
            spark, RULES.strip, expected_by_input, "binary"
        )
    ] == [*expected_by_input.values()]


@pytest.mark.parametrize(
    "start_markers, end_markers",
    [
        (("S", "B"), ("E", "B")),
        (("",), ("",)),
        (("S\nE", ".*", " S"), ()),
        ((), ("E",)),
    ],
)
def test_strip_matches_line_by_line_reference(spark, start_markers, end_markers):
    # Synthetic files, deliberately corrupted with invalid UTF-8.
    fragments = [
        b"S",
        b"E",
        b"B",
        b".*",
        b" ",
        b"\n",
        b"\n",
        b"\r",
        b"\xe2\x80\xa8",
        b"\xe9",
        b"\xc2\x85",
    ]
    rng = random.Random(2)
    file_contents = [
        b"".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)
    ]
    stripped = evaluate_column_function(
        spark, TextRules((), start_markers, end_markers).strip, file_contents, "binary"
    )
    assert [*map(tuple, stripped)] == [
        plain.strip(raw_bytes, start_markers, end_markers)
        for raw_bytes in file_contents
    ]


def test_long_book_is_processed_without_truncation(spark):
    raw_bytes = b"START\n" + b"word other\n" * 200_000 + b"last\nEND"

    def build_term_bag(col):
        return text.term_bag(text.extract_terms(RULES.strip(col)["body"]))

    assert evaluate_column_function(spark, build_term_bag, [raw_bytes], "binary")[
        0
    ].counts == [1, 200_000, 200_000]


def test_from_table_groups_rules_by_kind(spark):
    rows = [
        ("stop_word", "b"),
        ("stop_word", "a"),
        ("stop_word", "a"),
        ("end_marker", " E"),
        ("x", "y"),
    ]
    assert TextRules.from_table(create_df(spark, rows, "text_rules")) == TextRules(
        ("a", "b"), (), (" E",)
    )


def test_from_table_raises_on_too_many_rules(spark):
    rules_df = spark.range(200_000).select(
        lit("stop_word").alias("rule_kind"),
        F.col("id").cast("string").alias("rule_text"),
    )
    with pytest.raises(ValueError, match="text rules"):
        TextRules.from_table(rules_df)
