r"""Parse and serialize the manifest and id list line formats.

A manifest line lists a shelf's books with their titles and files, and the files' total size::

    ["SHELF_URL" {:ebooks ([[7 "A title"] "FILE_URL"] [[8 "Another"] "FILE_URL"]), :size 300}]

An id list line contains only the book ids::

    ["SHELF_URL" (7 8)]

Whitespace must match exactly. Titles use the escapes ``\"``, ``\\``, ``\n``, ``\t``
and ``\r``, and an italic title may be wrapped as ``{:tag :i, :attrs nil, :content ("A title")}``.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from evenshelf.functions.binding import let

# Characters that are escaped in a title, besides the backslash itself.
_ESCAPES = {'"': r"\"", "\n": r"\n", "\t": r"\t", "\r": r"\r"}

_NUMBER = "[0-9]{1,18}+"
_URL = r'[^"\\\r\n]++'
_TEXT = r'(?:[^"\\\r\n]++|\\["\\ntr])*+'
_ITALIC_START = re.escape("{:tag :i, :attrs nil, :content (")
_ITALIC_END = re.escape(")}")
_ENTRY = (
    rf'\[\[{_NUMBER} (?:"{_TEXT}"|{_ITALIC_START}"{_TEXT}"{_ITALIC_END})\] "{_URL}"\]'
)
_ENTRY_FIELDS = (
    rf'\[\[({_NUMBER}) (?:{_ITALIC_START})?"({_TEXT})"(?:{_ITALIC_END})?\] "({_URL})"\]'
)
_SHELF_PREFIX = rf'\A\["({_URL})" '
_SIZE_SUFFIX = rf", :size ({_NUMBER})\}}\]\z"
_MANIFEST_LINE = (
    rf"{_SHELF_PREFIX}\{{:ebooks \((?:{_ENTRY}(?: {_ENTRY})*+)?\){_SIZE_SUFFIX}"
)
_ID_LIST_LINE = rf"{_SHELF_PREFIX}\((?:{_NUMBER}(?: {_NUMBER})*+)?\)\]\z"


def is_manifest_line(line: Column) -> Column:
    """Check whether the line is a well-formed manifest line."""
    return line.isNotNull() & line.rlike(_MANIFEST_LINE)


def is_id_list_line(line: Column) -> Column:
    """Check whether the line is a well-formed id list line."""
    return line.isNotNull() & line.rlike(_ID_LIST_LINE)


def shelf_url(line: Column) -> Column:
    """Extract the shelf URL from a well-formed line in either format."""
    return regexp_extract(line, _SHELF_PREFIX, 1)


def stated_bytes(line: Column) -> Column:
    """Extract the declared size in bytes from a well-formed manifest line."""
    return regexp_extract(line, _SIZE_SUFFIX, 1).try_cast("long")


def entries(line: Column) -> Column:
    """Parse a well-formed manifest line into an array of (book_id, title, file_url) structs."""

    def parse_entry(entry: Column) -> Column:
        book_id, title, file_url = (
            regexp_extract(entry, _ENTRY_FIELDS, i) for i in (1, 2, 3)
        )
        return struct(
            book_id.cast("long").alias("book_id"),
            let(title, _unescape).alias("title"),
            file_url.alias("file_url"),
        )

    return transform(_extract_matches_after_shelf(line, _ENTRY), parse_entry)


def count_entries(line: Column) -> Column:
    """Count the entries in a well-formed manifest line without parsing their fields."""
    return size(_extract_matches_after_shelf(line, _ENTRY)).cast("long")


def book_ids(line: Column) -> Column:
    """Extract the book ids from a well-formed id list line, preserving order."""
    return _extract_matches_after_shelf(line, _NUMBER).cast("array<long>")


def format_manifest_line(
    shelf: Column, shelf_entries: Column, n_bytes: Column
) -> Column:
    """Format a manifest line from an array of structs with book_id, title and file_url."""
    formatted = transform(
        shelf_entries,
        lambda entry: format_string(
            '[[%s "%s"] "%s"]',
            entry["book_id"],
            _escape(entry["title"]),
            entry["file_url"],
        ),
    )
    return format_string(
        '["%s" {:ebooks (%s), :size %s}]', shelf, concat_ws(" ", formatted), n_bytes
    )


def format_id_list_line(shelf: Column, ids: Column) -> Column:
    """Format an id list line."""
    return format_string(
        '["%s" (%s)]', shelf, concat_ws(" ", ids.cast("array<string>"))
    )


def escape_to_single_line(line: Column) -> Column:
    """Escape line breaks and a leading byte order mark, which do not round-trip in a text file.

    Only malformed lines contain these characters, and the escapes are invalid in both formats, so
    a malformed line is still a single malformed line after being written and read back.
    """
    single_line = _replace_each(line, [("\n", r"\u000a"), ("\r", r"\u000d")])
    return regexp_replace(single_line, r"\A\x{feff}", r"\\ufeff")


def _extract_matches_after_shelf(line: Column, pattern: str) -> Column:
    return regexp_extract_all(regexp_replace(line, _SHELF_PREFIX, ""), lit(pattern), 0)


def _escape(title: Column) -> Column:
    return _replace_each(coalesce(title, lit("")), [("\\", "\\\\"), *_ESCAPES.items()])


def _unescape(title: Column) -> Column:
    # Split on escaped backslashes first so they cannot start another escape sequence.
    replacements = [(escaped, character) for character, escaped in _ESCAPES.items()]
    segments = transform(
        split(title, r"\\\\"), lambda segment: _replace_each(segment, replacements)
    )
    return when(title.contains("\\"), array_join(segments, "\\")).otherwise(title)


def _replace_each(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
