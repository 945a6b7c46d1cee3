"""Threshold-based text quality rules, compiled into a single expression of built-in functions.

The metrics and most default thresholds follow Rae et al., "Scaling Language Models" (2021). There
is no shuffle and no Python runs on executors.
"""

from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from evenshelf.functions.binding import let
from evenshelf.llm.columns import filter_by_struct, whole_text, with_struct_fields


class QualityRule(NamedTuple):
    """Optional, inclusive bounds that the metric named by ``measure`` must satisfy.

    If ``languages`` is set, documents known to be in any other language always pass.
    """

    name: str
    measure: str
    lowest: float | None = None
    highest: float | None = None
    languages: Collection[str] | None = None


TOO_SHORT = QualityRule("too_short", "n_words", lowest=50)
REPEATED_PHRASES = QualityRule("repeated_phrases", "repeat_word_ratio", highest=0.5)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule("odd_word_length", "mean_word_length", lowest=3, highest=10),
    QualityRule("many_symbols", "symbol_ratio", highest=0.1),
    QualityRule(
        "few_stop_words",
        "stop_word_ratio",
        lowest=0.02,
        languages=("en", "de", "fr", "es"),
    ),
    QualityRule("repeated_lines", "dup_line_ratio", highest=0.5),
    QualityRule("mostly_bullets", "bullet_line_ratio", highest=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", highest=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et il la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split())

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"^\s*+[-*•‣◦]\s"
_ELLIPSIS_LINE = r"(?:\.\.\.|…)\s*+\z"
_PHRASE_WORDS = 3


def judge_quality(
    docs: DataFrame,
    rules: Iterable[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
    lang: str | None = None,
) -> DataFrame:
    """Add the quality metrics, the names of the ``failed_rules``, and ``kept`` (true if none failed).

    Words are delimited by ASCII whitespace, and only lines that contain a word are counted.

    * ``n_words``, ``n_lines``; ``word_chars``, the number of code points in words.
    * ``n_symbols``, the characters among ``#*$%&|<>``; ``n_stop_words``, in lower, title or upper case.
    * ``n_repeat_words``, the words covered by a trigram that occurs more than once in the text.
    * ``n_dup_lines``, the duplicates of an earlier line; ``n_bullet_lines``; ``n_ellipsis_lines``.
    * Per word: ``mean_word_length``, ``symbol_ratio``, ``stop_word_ratio``, ``repeat_word_ratio``.
    * Per line: ``dup_line_ratio``, ``bullet_line_ratio``, ``ellipsis_line_ratio``.

    ``rules`` may be any rows with the fields of a ``QualityRule``, and ``lang`` names the language
    column. All metrics are 0 for null or blank text. Each row is evaluated independently on its full
    text, so duplicate rows produce duplicate results and empty input produces no rows. Other columns
    pass through; existing columns with the output names are overwritten.
    """
    return with_struct_fields(
        docs, _evaluate_rules(whole_text(text), rules, stop_words, lang)
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Iterable[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
    lang: str | None = None,
) -> DataFrame:
    """Return the rows that ``judge_quality`` marks as ``kept``, with all columns unchanged."""
    evaluation = _evaluate_rules(whole_text(text), rules, stop_words, lang)
    return filter_by_struct(docs, evaluation, lambda result: result["kept"])


def _evaluate_rules(
    text: Column,
    rules: Iterable[QualityRule],
    stop_words: Collection[str],
    lang: str | None,
) -> Column:
    def compute_counts(tokens: Column) -> dict[str, Column]:
        return _counts(text, tokens["words"], tokens["lines"], stop_words)

    def apply_rules(counts: Column) -> Column:
        metrics = {
            name: counts[name].cast("long") for name in compute_counts(tokenized)
        } | _compute_ratios(counts)
        failures = [
            _rule_name_if_failed(QualityRule(*rule), metrics, lang) for rule in rules
        ]
        failed_rules = array_compact(array(*failures).cast("array<string>"))
        return _build_struct(
            metrics | {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
        )

    words = regexp_extract_all(text, lit(_WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    tokenized = _build_struct({"words": words, "lines": lines})
    return let(
        let(tokenized, lambda tokens: _build_struct(compute_counts(tokens))),
        apply_rules,
    )


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> dict[str, Column]:
    # Match three case variants of each stop word to avoid lowercasing every word in the text.
    case_variants = {
        to_case(word)
        for word in stop_words
        for to_case in (str.lower, str.title, str.upper)
    }
    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(sorted(case_variants)))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(_BULLET_LINE))),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE))
        ),
    }


def _compute_ratios(counts: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Only n-grams with duplicate hashes are built as strings and compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_PHRASE_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return _build_struct(
            {"phrase": concat_ws(" ", *get_ngram(start)), "start": start}
        )

    def get_word_positions(ngram: Column) -> Column:
        return sequence(ngram["start"], ngram["start"] + (_PHRASE_WORDS - 1))

    last_start = size(words) - _PHRASE_WORDS
    packed_hashes = transform(sequence(lit(0), last_start), pack_hash_and_start)
    candidates = _filter_to_duplicate_keys(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    repeated_ngrams = _filter_to_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram["phrase"]
    )
    n_covered = size(
        array_distinct(flatten(transform(repeated_ngrams, get_word_positions)))
    )
    return when(last_start > 0, n_covered).otherwise(0)


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once, in O(n log n) rather than O(n^2).

    Sorting the items must also order them by ``key``, so that duplicates are adjacent.
    """

    def filter_sorted(sorted_items: Column) -> Column:
        def has_adjacent_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_adjacent_duplicate)

    return let(sort_array(items), filter_sorted)


def _rule_name_if_failed(
    rule: QualityRule, metrics: dict[str, Column], lang: str | None
) -> Column:
    if rule.measure not in metrics:
        raise ValueError(
            f"rule {rule.name!r} needs one of the measures {sorted(metrics)}"
        )
    value = metrics[rule.measure]
    is_violated = (value < lit(rule.lowest)) | (value > lit(rule.highest))
    if lang and rule.languages:
        is_violated &= col(lang).isNull() | col(lang).isin(*rule.languages)
    return when(is_violated, rule.name)


def _build_struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
