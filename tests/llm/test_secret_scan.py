"""All keys, passwords and digests in this module are synthetic test data."""

import hashlib
import random
import re
import string

import tiktoken

from evenshelf.llm import queries
from evenshelf.llm.secret_scan import find_secrets, redact_secrets
from evenshelf.llm.segments import SPLIT_PATTERN
from evenshelf.llm.vocabularies import read_tiktoken_ranks, resolve_tokenizer_path
from tests.llm.corpus import MIXED_TEXTS, collect_sorted, documents, generate_prose

RANKS_PATH = resolve_tokenizer_path(queries.SECRET_SCAN_RANKS_FILE)
FAKE_HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
SECRET_LIKE_TEXTS = [
    f'😀é token = "{FAKE_HEX_TOKEN}" and {FAKE_ACCESS_KEY}',
    "PassWord:abcdef pASSWD'  = 'abcde API_KEY=a.b-c/d apikey:123456",
    "token=token =abcdefgh secret\t=abcdefgh ſecret=abcdefgh to\u212aen=abcdefgh",
    f"{FAKE_ACCESS_KEY[:-1]} x{FAKE_ACCESS_KEY}Zz {FAKE_HEX_TOKEN[:23]} g{FAKE_HEX_TOKEN[:24]}g {FAKE_HEX_TOKEN.upper()}",
]


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text or "", re.I | re.A)
    candidates = [("assign", m.span(), 6) for m in assignments if len(m[2]) >= 6]
    candidates += [
        ("access", m.span(), 20) for m in re.finditer("AKIA[A-Z0-9]+", text or "")
    ]
    candidates += [("hex", m.span(), 24) for m in re.finditer("[0-9a-f]+", text or "")]
    spans = [
        (kind, start, end)
        for kind, (start, end), min_length in candidates
        if end - start >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(spark, texts):
    rows = collect_sorted(find_secrets(documents(spark, texts), RANKS_PATH))
    return [list(map(tuple, row.secrets)) for row in rows]


def test_known_patterns_match_python_reference(spark):
    texts = [
        *SECRET_LIKE_TEXTS,
        *MIXED_TEXTS,
        f"{generate_prose(0, 30_000)} secret={FAKE_HEX_TOKEN}",
    ]
    pattern_spans = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert pattern_spans == [reference_spans(text) for text in texts]
    assert pattern_spans[0] == [("assign", 3, 52), ("hex", 12, 52), ("access", 58, 78)]


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    docs_df = documents(
        spark, ["é Token: 'abcdef' secret=abcde", f"{FAKE_ACCESS_KEY}TOKEN=abcdef"]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = ["assign:2:16", "access:0:25,assign:20:32"]
    findings = collect_sorted(queries.secret_findings(spark, str(tmp_path)))
    assert [row.base_sha256 for row in findings] == [
        hashlib.sha256(serialized.encode()).hexdigest() for serialized in expected
    ]
    assert (
        collect_sorted(redact_secrets(docs_df, RANKS_PATH))[0].text
        == "é Token: '[SECRET]' secret=abcde"
    )


def test_random_strings_are_detected_by_token_ratio(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=36))
        for _ in range(200)
    ]
    detected_spans = scan_secret_spans(spark, [f"use {key} here" for key in keys])
    assert sum(spans == [("random", 4, 40)] for spans in detected_spans) >= 196


def test_single_case_keys_are_distinguished_from_names(spark):
    # Synthetic test data: none of these is a real key or seed.
    keys = [
        "qzxkvjwpfhgtrbnmdlcsyeua",
        "QZXKVJWPFHGTRBNMDLCSYEUA",
        "JBSWY3DPEHPK3PXPJBSWY3DPEHPK3PXP",
        "qzx7kvjw42pfhg9trbn3mdlc",
        "QZXKV-JWPFH-GTRBN-MDLCS-YEUAQ",
    ]
    names = [
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
        "POP_JUMP_IF_NOT_NONE",
        "to-be-or-not-to-be-it",
    ]
    detected_spans = scan_secret_spans(
        spark, [f"use {text} here" for text in keys + names]
    )
    assert detected_spans == [[("random", 4, 4 + len(key))] for key in keys] + [
        []
    ] * len(names)


def test_digests_identifiers_and_long_words_are_not_flagged(spark):
    negative_cases = [
        FAKE_HEX_TOKEN.upper(),
        "123e4567-e89b-12d3-a456-426614174000",
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQ",
        "checksum: Zk3PqX9vLm2RtY8wBn4HcJ7d",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean",
        "maximum_number_of_open_files_2",
        "usr/local/share/applications/x11",
        "Donaudampfschifffahrtsgesellschaft",
        "4092584840198885409258",
        "-".join(["to-be-or-not-to-be-it"] * 9),
        "https://doi.org/10.1016/S0140-6736-20-30183-5",
        "see 10.1016/S0140-6736-20-30183-5.",
        "https://shop.example.com/dp/B08N5WRWNW/ref=sr_1_3",
    ]
    assert scan_secret_spans(spark, negative_cases) == [[]] * len(negative_cases)


def test_only_keys_are_redacted_within_url(spark):
    key = "Zk3PqX9vLm2RtY8wBn4HcJ7d"
    url_template = "https://a.example/hooks/T01/{}/x?sig={}"
    [redacted] = collect_sorted(
        redact_secrets(
            documents(spark, [url_template.format(key, f"{key}/9")]), RANKS_PATH
        )
    )
    assert redacted.text == url_template.format("[SECRET]", "[SECRET]")


def test_detection_matches_reference_token_ratio_at_any_length(spark):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_tiktoken_ranks(RANKS_PATH),
        special_tokens={},
    )
    rng = random.Random(1)
    fragments = ["the", "ing", "tion", *"QzXjKv7"]
    texts = [
        "".join(rng.choices(fragments, k=n))
        for n in [*[20, 60] * 150, *[5000] * 20, 300_000]
    ]
    expected = [len(text) <= 1.8 * len(encoding.encode(text)) for text in texts]
    assert list(map(bool, scan_secret_spans(spark, texts))) == expected
    assert 20 < sum(expected) < 300


def test_redaction_merges_overlapping_spans_and_leaves_no_secrets(spark):
    texts = [
        SECRET_LIKE_TEXTS[0],
        "key Zk3PqX9vLm2RtY8wBn4HcJ7d.",
        "nothing here",
        None,
    ]
    redacted = [
        row.text
        for row in collect_sorted(redact_secrets(documents(spark, texts), RANKS_PATH))
    ]
    assert redacted == [
        '😀é token = "[SECRET]" and [SECRET]',
        "key [SECRET].",
        "nothing here",
        None,
    ]
    assert scan_secret_spans(spark, redacted) == [[]] * 4


def test_report_counts_and_digests_match_reference_spans(
    spark, corpus_dir, corpus_texts
):
    findings = collect_sorted(queries.secret_findings(spark, corpus_dir))
    for row, text in zip(findings, corpus_texts, strict=True):
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        )
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert row[1:4] == tuple(map(serialized.count, ("assign", "access", "hex")))
