"""Decode, clean and tokenize book files and count their terms using only built-in expressions."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    endswith,
    get,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from evenshelf.functions.binding import let

# The default English stop words.
STOP_WORDS = tuple(
    "a all and any are for in is it of on or our so that the this to we".split()
)

_LINE_END = r"(?>\r\n?|\n)"
_REST_OF_LINE = r"[^\r\n]*+"


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8. Invalid sequences become U+FFFD and a byte order mark is preserved."""
    return make_valid_utf8(raw.cast("string"))


def byte_length(value: Column | str) -> Column:
    """Return the length in bytes of a binary value or UTF-8 string, or 0 for null."""
    return coalesce(octet_length(value), lit(0)).cast("long")


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens of ASCII letters, digits and underscores. Null gives []."""
    # Replace non-ASCII characters first, since some (e.g. the Kelvin sign) lowercase to ASCII.
    ascii_text = regexp_replace(coalesce(text, lit("")), r"[^\x00-\x7f]+", " ")
    return array_remove(split(lower(ascii_text), r"\W+"), "")


def drop_stop_words(tokens: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def extract_terms(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Tokenize text and remove stop words."""
    return drop_stop_words(tokenize(text), stop_words)


def term_bag(terms: Column) -> Column:
    """Count term frequencies within each row to avoid shuffling every occurrence.

    Returns a struct of ``n_terms`` (total occurrences), the sorted distinct ``terms`` and a
    parallel array of ``counts``.
    """

    def find_run_ends(sorted_terms: Column) -> Column:
        def is_run_end(index: Column) -> Column:
            return (index > 0) & ~get(sorted_terms, index - 1).eqNullSafe(
                get(sorted_terms, index)
            )

        return F.filter(sequence(lit(0), size(sorted_terms)), is_run_end)

    def build_bag(sorted_terms: Column, ends: Column) -> Column:
        counts = transform(
            ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0))
        )
        return struct(
            size(sorted_terms).alias("n_terms"),
            transform(ends, lambda end: get(sorted_terms, end - 1)).alias("terms"),
            counts.alias("counts"),
        )

    return let(
        sort_array(terms),
        lambda sorted_terms: let(
            find_run_ends(sorted_terms), lambda ends: build_bag(sorted_terms, ends)
        ),
    )


def extract_body_lines(
    text: Column, start_markers: Collection[str], end_markers: Collection[str]
) -> Column:
    """Extract the lines between the first start marker and the next end marker (or end of text).

    Markers are matched as literal line prefixes. Each line includes its preceding line break.
    Returns null if there is no start marker.
    """
    pattern = lit(_build_body_pattern(start_markers, end_markers))
    return get(regexp_extract_all(text, pattern, 1), 0)


def strip_boilerplate(
    text: Column, start_markers: Collection[str], end_markers: Collection[str]
) -> Column:
    """Strip a book's header and footer, returning a struct of body, has_start and has_end.

    The body is the lines from ``extract_body_lines`` joined by spaces. It is empty if there is no
    start marker, and null if the text is null.
    """
    has_footer_pattern = (
        rf"{_build_body_pattern(start_markers, end_markers)}{_LINE_END}(?!\z)"
    )

    def build_result(lines: Column) -> Column:
        body = substr(regexp_replace(lines, _LINE_END, " "), lit(2))
        # If the text does not end with the body, it has a footer and needs no second regex scan.
        ends_with_body = endswith(btrim(text, lit("\r\n")), btrim(lines, lit("\r\n")))
        return struct(
            coalesce(body, when(text.isNotNull(), "")).alias("body"),
            lines.isNotNull().alias("has_start"),
            (
                lines.isNotNull() & (~ends_with_body | text.rlike(has_footer_pattern))
            ).alias("has_end"),
        )

    return let(extract_body_lines(text, start_markers, end_markers), build_result)


def _build_body_pattern(
    start_markers: Collection[str], end_markers: Collection[str]
) -> str:
    """Build a single-pass regex for the body. A trailing line break does not start a new line."""
    start = _build_marker_pattern(start_markers)
    end = _build_marker_pattern(end_markers)
    header = (
        rf"\A(?:(?!{start}){_REST_OF_LINE}{_LINE_END})*+(?!\z){start}{_REST_OF_LINE}"
    )
    return rf"{header}((?:{_LINE_END}(?!\z|{end}){_REST_OF_LINE})*+)"


def _build_marker_pattern(markers: Collection[str]) -> str:
    """Build a regex matching any marker. Multi-line ones cannot prefix a line and are skipped."""
    alternatives = [
        re.escape(marker) for marker in markers if not re.search("[\r\n]", marker)
    ]
    return f"(?:{'|'.join(alternatives)})" if alternatives else "(?!)"
