"""Secret detection based on known credential patterns and poor tokenizer compression.

A BPE tokenizer averages three or more characters per token on natural language or code, but barely
more than one on a random key. Digests and identifiers are excluded before that check, because they
look just as random but are public.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, struct

from evenshelf.llm.columns import (
    ChunkFunction,
    map_text_chunks,
    records,
    unique_column_name,
    with_struct_fields,
)
from evenshelf.llm.segments import SPLIT_PATTERN
from evenshelf.llm.vocabularies import read_tiktoken_ranks

MIN_RANDOM_CHARS = 20
MAX_CHARS_PER_TOKEN = 1.8
PLACEHOLDER = "[SECRET]"

# Known credential formats: (kind, regex that captures the secret, minimum secret length).
_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in _SECRET_PATTERNS)
RANDOM_KIND = "random"

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"

# Allowlist of strings that are not secrets, however poorly they tokenize.
_NON_SECRET_PATTERN = re.compile(
    r"""
      (?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})  # digest
    | (?i:md5|sha1|sha224|sha256|sha384|sha512)-.*                  # named digest
    | (?:.*[/_-])?(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})  # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                   # ULID
    | [0-9+/_TZ-]++                                                 # number, date or time
    """,
    re.VERBOSE,
)

# Matches identifiers and paths, but also single-case keys, so a match alone does not rule out a secret.
_WORD = re.compile("[A-Z]?[a-z]{2,}+|[A-Z]{2,}+")
_WORD_SEQUENCE = re.compile(
    "[/_-]*+(?:(?:" + _WORD.pattern + ")[0-9]{0,4}+(?:[/_-]++[0-9]*+)*+)++"
)
_ALPHANUMERIC_RUN = re.compile(f"[A-Za-z0-9]{{{MIN_RANDOM_CHARS}}}")

_DIGEST_LABEL = re.compile(
    r"(?i)(?:md5|sha-?\d+|checksum|digest|commit|etag)[\"':= ]{1,4}\Z"
)
_LABEL_LOOKBEHIND_CHARS = 12

# An entire DOI is public. In a URL path, a slash is a segment separator rather than a key character.
_PATH = r'/[^\s?#"<>]*+'
_DOI = re.compile(rf"\b10\.[0-9]{{4,9}}{_PATH}")
_LINK = re.compile(rf"\w\.[A-Za-z]{{2,}}+(?::[0-9]++)?{_PATH}")

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


class SecretSpan(NamedTuple):
    """A match from ``start`` to ``end``. Only the part from ``secret_start`` on needs redacting."""

    kind: str
    start: int
    end: int
    secret_start: int


def find_secrets(
    docs: DataFrame,
    ranks_path: str,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    text: str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) spans sorted by start.

    Offsets are in code points and ``end`` is exclusive. The kinds are ``assign`` (a password,
    secret, token or API key, from the keyword to the end of its value), ``access`` (a cloud access
    key id), ``hex`` (24 or more lowercase hex digits) and ``random`` (any other string of 20 or
    more key characters with at most ``max_chars_per_token`` under the tiktoken ranks at
    ``ranks_path``). URL paths are checked segment by segment. Spans of different kinds may overlap,
    and ties on start are broken in the order listed above.

    A null or empty text has no secrets. Each row is scanned independently and in full, so duplicate
    rows get identical results and empty input returns no rows. An existing ``secrets`` column is
    replaced.
    """

    def to_span_records(
        texts: pa.Array, spans_by_row: dict[int, list[SecretSpan]]
    ) -> pa.Array:
        row_spans = (spans_by_row.get(row, ()) for row in range(len(texts)))
        spans = [
            [(span.kind, span.start, span.end) for span in row] for row in row_spans
        ]
        return records(secrets=pa.array(spans, pa.list_(_SPAN_TYPE)))

    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    scan_result = _scan_text(
        docs.sparkSession,
        text,
        ranks_path,
        max_chars_per_token,
        to_span_records,
        schema,
    )
    return with_struct_fields(docs, scan_result)


def redact_secrets(
    docs: DataFrame,
    ranks_path: str,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    placeholder: str = PLACEHOLDER,
    text: str = "text",
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with a placeholder, merging overlapping spans.

    Only the value of an assignment is redacted. All rows are kept, and other columns and null texts
    are unchanged.
    """

    def redact_chunk(
        texts: pa.Array, spans_by_row: dict[int, list[SecretSpan]]
    ) -> pa.Array:
        redacted = [None] * len(texts)
        for row, spans in spans_by_row.items():
            redacted[row] = _replace(texts[row].as_py(), spans, placeholder)
        return pa.array(redacted, pa.string())

    scan_result = _scan_text(
        docs.sparkSession, text, ranks_path, max_chars_per_token, redact_chunk, "string"
    )
    temp_col = unique_column_name(docs, "redacted")
    scanned = with_struct_fields(docs, struct(scan_result.alias(temp_col)))
    return scanned.withColumn(text, coalesce(temp_col, text)).drop(temp_col)


def _scan_text(
    spark: SparkSession,
    text: str,
    ranks_path: str,
    max_chars_per_token: float,
    build_result: Callable[[pa.Array, dict[int, list[SecretSpan]]], pa.Array],
    return_type: str,
) -> Column:
    ranks = spark.sparkContext.broadcast(read_tiktoken_ranks(ranks_path))

    def make_chunk_function() -> ChunkFunction:
        scanner = _SecretScanner(ranks.value, max_chars_per_token)
        return lambda texts: build_result(texts, scanner.spans_by_row(texts))

    return map_text_chunks(text, make_chunk_function, return_type)


class _SecretScanner:
    def __init__(self, ranks: dict[bytes, int], max_chars_per_token: float):
        self.max_chars_per_token = max_chars_per_token
        self.encoding = tiktoken.Encoding(
            "scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.shapes = [
            (kind, re.compile(pattern, re.ASCII), min_len)
            for kind, pattern, min_len in _SECRET_PATTERNS
        ]
        self.candidate = re.compile(f"{_KEY_CHARACTER}{{{MIN_RANDOM_CHARS},}}={{0,2}}")
        self.any_match = "|".join(
            [self.candidate.pattern, *(pattern for _, pattern, _ in _SECRET_PATTERNS)]
        )

    def spans_by_row(self, texts: pa.Array) -> dict[int, list[SecretSpan]]:
        """Return spans by row index. A regex prefilter avoids converting most texts to Python strings."""
        has_match = pc.match_substring_regex(texts, self.any_match).to_numpy(
            zero_copy_only=False
        )
        row_spans = {
            row: self.spans(texts[row].as_py())
            for row in np.flatnonzero(has_match).tolist()
        }
        return {row: spans for row, spans in row_spans.items() if spans}

    def spans(self, text: str) -> list[SecretSpan]:
        spans = [
            SecretSpan(kind, *match.span(), match.start(1))
            for kind, pattern, min_len in self.shapes
            for match in pattern.finditer(text)
            if len(match[1]) >= min_len
        ]
        is_covered = np.zeros(len(text), bool)
        for span in spans:
            is_covered[span.secret_start : span.end] = True
        spans += [
            SecretSpan(RANDOM_KIND, *match.span(), match.start())
            for match in self.candidate.finditer(_mask_dois_and_split_urls(text))
            if not is_covered[match.start() : match.end()].all()
            and not _is_non_secret(match)
            and self.looks_random(match[0])
            and not self.reads_as_words(match[0])
        ]
        return sorted(spans, key=lambda span: span.start)

    def looks_random(self, candidate: str) -> bool:
        return len(candidate) <= self.max_chars_per_token * self.n_tokens(candidate)

    def reads_as_words(self, candidate: str) -> bool:
        """Recheck an identifier as lowercase prose, since separators and capitals add tokens."""
        if _ALPHANUMERIC_RUN.search(candidate) or not _WORD_SEQUENCE.fullmatch(
            candidate
        ):
            return False
        words = _WORD.findall(candidate)
        as_prose = "".join(f" {word.lower()}" for word in words)
        return sum(map(len, words)) > self.max_chars_per_token * self.n_tokens(as_prose)

    def n_tokens(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))


def _mask_dois_and_split_urls(text: str) -> str:
    """Replace DOIs and the slashes in URL paths with spaces, preserving character offsets."""
    without_dois = _DOI.sub(lambda doi: " " * len(doi[0]), text)
    return _LINK.sub(lambda url: url[0].replace("/", " "), without_dois)


def _is_non_secret(match: re.Match) -> bool:
    prefix = match.string[
        max(match.start() - _LABEL_LOOKBEHIND_CHARS, 0) : match.start()
    ]
    return bool(_NON_SECRET_PATTERN.fullmatch(match[0]) or _DIGEST_LABEL.search(prefix))


def _replace(text: str, spans: list[SecretSpan], placeholder: str) -> str:
    def iter_unredacted_parts() -> Iterator[str]:
        cursor = 0
        for start, end in sorted((span.secret_start, span.end) for span in spans):
            if start >= cursor:
                yield text[cursor:start]
            cursor = max(cursor, end)
        yield text[cursor:]

    return placeholder.join(iter_unredacted_parts())
