"""All addresses and numbers in this module are synthetic test data or published examples."""

import hashlib
import random
import re
import time

import pytest

from evenshelf.llm import check_digits, queries
from evenshelf.llm.personal_data import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpus import MIXED_TEXTS, collect_sorted, documents
from tests.support import (
    evaluate_column_function,
    create_df,
    get_executed_plan,
    collect_sorted_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_.@-+ ()\né😀0159",
    "a@b.c",
    "x.y",
    "255.",
    "256.",
    "1.2.",
    "007",
    "99999999999",
    "+49 30",
    "4111 1111 1111 1111",
    "4111-1111",
    " version ",
    " order ",
    " card ",
]


def luhn(digits):
    doubled = (
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(doubled))) % 10 == 0


def plain_spans(text):
    def is_valid_match(kind, matched_text):
        digits = re.sub("[^0-9]", "", matched_text)
        return {
            "email": lambda: True,
            "ip": lambda: max(map(int, matched_text.split("."))) <= 255,
            "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 8 <= len(digits) <= 15,
        }[kind]()

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(kind, match[0])
    ]


def plainly_redacted(text):
    parts, cursor = [], 0
    for kind, start, end in sorted(
        plain_spans(text), key=lambda span: (*span[1:], span[0])
    ):
        if start >= cursor:
            parts.append(f"{text[cursor:start]}[{kind.upper()}]")
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def found(spark, texts, **options):
    rows = collect_sorted(find_personal_data(documents(spark, texts), **options))
    return [row.personal_data for row in rows]


@pytest.fixture(scope="module")
def tangled_texts():
    rng = random.Random(0)
    fuzzed_texts = (
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 60))) for _ in range(3000)
    )
    return [
        *MIXED_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.2.3.4",
        *fuzzed_texts,
    ]


def test_high_confidence_spans_match_reference_in_any_context(spark, tangled_texts):
    expected = list(map(plain_spans, tangled_texts))
    assert {kind for spans in expected for kind, *_ in spans} == set(REFERENCE_PATTERNS)
    for spans, expected_spans in zip(found(spark, tangled_texts), expected):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_PATTERNS
        ] == expected_spans


def test_redaction_merges_overlapping_spans(spark, tangled_texts):
    redacted = collect_sorted(
        redact_personal_data(
            documents(spark, tangled_texts), HIGH_CONFIDENCE_RECOGNIZERS
        )
    )
    assert [row.text for row in redacted] == list(map(plainly_redacted, tangled_texts))


def test_luhn_and_iban_checksums_match_reference(spark):
    rng = random.Random(1)
    numbers = [
        "".join(rng.choices("0123456789", k=rng.randint(13, 19))) for _ in range(300)
    ]
    assert evaluate_column_function(spark, check_digits.passes_luhn, numbers) == list(
        map(luhn, numbers)
    )
    ibans = [
        f"GB{checksum:02}WEST{n[:13]}" for n in numbers[:3] for checksum in range(2, 99)
    ]
    expected = [
        int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        for iban in ibans
    ]
    assert (
        evaluate_column_function(spark, check_digits.passes_iban_check, ibans)
        == expected
    )
    assert sum(expected) == 3


def test_additional_recognizers_use_checksums_and_context(spark):
    cases = {
        "Pay DE89 3704 0044 0532 0130 00 EUR 12": "Pay [IBAN] EUR 12",
        "😀 GB82WEST12345698765432.": "😀 [IBAN].",
        "Amex 3782 822463 10005 expires": "Amex [SHORT_CARD] expires",
        "Call (212) 555-0142 now": "Call [LOCAL_PHONE] now",
        "TÉLÉPHONE : 01 99 00 12 34.": "TÉLÉPHONE : [LOCAL_PHONE].",
        "SSN 078-05-1120": "SSN [US_SSN]",
        "née 2 55 08 14 168 025 38": "née [FR_NIR]",
        "con 12345678Z,": "con [ES_DNI],",
    }
    negative_cases = [
        "GB83WEST12345698765432",
        "3782 822463 10005",
        "card 3782 822463 10006",
        "(212) 555-0142",
        "recall 212 555 0142",
        "call about order 212 555 0142",
        "call on 2024-03-01",
        "078-05-1120",
        "SSN 666-05-1120",
        "2 55 08 14 168 025 86",
        "12345678A",
        "invoice 12345678Z",
    ]
    redacted = collect_sorted(
        redact_personal_data(documents(spark, [*cases, *negative_cases]))
    )
    assert [row.text for row in redacted] == [*cases.values(), *negative_cases]


def test_context_words_adjust_score(spark):
    texts = [
        "10.0.0.1",
        "Server: 10.0.0.1",
        "10.0.0.1 (version)",
        f"server{' ' * 40}10.0.0.1",
    ]
    assert [spans[0].score for spans in found(spark, texts)] == [0.7, 1.0, 0.5, 0.7]
    assert list(map(len, found(spark, texts, threshold=0.6))) == [1, 1, 0, 1]
    [spans] = found(spark, ["call +1 (212) 555-0142 or +44 20 7946 0958"])
    assert [span.kind for span in spans] == ["phone", "phone"]


def test_supports_custom_recognizer(spark):
    badge_recognizer = Recognizer(
        "badge", "B-[0-9]+", 0.3, check_digits.passes_luhn, supporting="staff"
    )
    texts = ["staff B-18", "staff B-19", "B-18"]
    assert found(spark, texts, recognizers=[badge_recognizer]) == [
        [("badge", 6, 10, 0.6)],
        [],
        [],
    ]


def test_long_adversarial_texts_do_not_overflow_or_hang(spark):
    n = 300_000
    texts = ["a" * n + "@", "1" * n, "1 " * n, f"a@{'b.' * n}c", "+1" + " " * n]
    texts.append("é a@b.c" * 50_000)
    start_time = time.monotonic()
    spans = found(spark, texts)
    assert list(map(len, spans)) == [0, 0, 0, 1, 0, 50_000]
    assert spans[-1][-1][:3] == ("email", 349_995, 350_000)
    assert (
        collect_sorted(redact_personal_data(documents(spark, texts)))[-1].text
        == "é [EMAIL]" * 50_000
    )
    assert time.monotonic() - start_time < 90


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    schema = "doc_id long, text string, Personal_Data int, score string"
    assert find_personal_data(create_df(spark, [], schema)).collect() == []
    docs_df = create_df(spark, [(1, "a@b.c", 5, "own")] * 2 + [(None,) * 4], schema)
    assert collect_sorted_rows(find_personal_data(docs_df)) == [
        (None, None, None, []),
        *[(1, "a@b.c", "own", [("email", 0, 5, 0.8)])] * 2,
    ]


def test_plan_has_no_shuffle_or_python_udf(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for transform in (find_personal_data, redact_personal_data):
        assert not re.search(
            "Exchange|Python|Arrow|Pandas", get_executed_plan(transform(docs_df))
        )


def test_report_counts_and_digests_match_reference_spans(
    spark, corpus_dir, corpus_texts
):
    rows = collect_sorted(queries.personal_data_findings(spark, corpus_dir))
    assert len(rows) == len(corpus_texts) and any(row.spans for row in rows)
    for row, spans in zip(rows, map(plain_spans, corpus_texts)):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
