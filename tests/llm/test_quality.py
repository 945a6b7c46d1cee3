import re
from collections import Counter

import pytest

from evenshelf.llm import queries, queries_sql
from evenshelf.llm.quality import QualityRule, judge_quality, filter_by_quality
from tests.llm.corpus import MIXED_TEXTS, collect_sorted, documents, generate_prose
from tests.support import assert_tables_equal, get_executed_plan


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    counts_df = judge_quality(documents(spark, MIXED_TEXTS)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert [row[1:] for row in collect_sorted(counts_df)] == [
        reference_counts(text) for text in MIXED_TEXTS
    ]


def test_failed_rules_are_reported_by_name(spark):
    lines = [generate_prose(seed, 12).rstrip(".,") for seed in range(10)]
    expected_failures = {
        generate_prose(1, 200): [],
        generate_prose(1, 200, "de"): [],
        generate_prose(2, 49): ["too_short"],
        " ".join([generate_prose(3, 40)] * 2): ["repeated_phrases"],
        generate_prose(4, 100) + " " + "x" * 1000: ["odd_word_length"],
        generate_prose(5, 100)
        + " #a #b #c #d #e #f #g #h #i #j #k #l": ["many_symbols"],
        " ".join(f"item{i}" for i in range(80)): ["few_stop_words"],
        "\n".join(f"{line}\nMore\nMore" for line in lines): ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["mostly_bullets"],
        "\n".join(f"{line}..." for line in lines): ["cut_off_lines"],
    }
    rows = collect_sorted(judge_quality(documents(spark, expected_failures)))
    assert [row.failed_rules for row in rows] == list(expected_failures.values())
    assert [row.kept for row in rows] == [
        not rule_names for rule_names in expected_failures.values()
    ]


def test_rule_bounds_are_inclusive_and_configurable(spark):
    docs_df = documents(spark, ["a", "a b", "a b c", "a b c d"])
    filtered_df = filter_by_quality(docs_df, [("two_or_three", "n_words", 2, 3)])
    assert collect_sorted(filtered_df) == [(1, "a b"), (2, "a b c")]
    assert filter_by_quality(docs_df, []).count() == 4
    with pytest.raises(ValueError, match="n_pages"):
        judge_quality(docs_df, [QualityRule("n_pages", "n_pages", 1)])


def test_plan_tokenizes_once_without_shuffle_or_python_udf(spark, corpus_dir):
    plan = get_executed_plan(
        filter_by_quality(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1


def test_report_matches_reference_sql(spark, corpus_dir, stated):
    actual = queries.quality_verdicts(spark, corpus_dir).toArrow()
    assert_tables_equal(actual, stated(queries_sql.QUALITY_VERDICTS))
