"""URL conventions for library site pages and mirror files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    substring_index,
    when,
)

from evenshelf.functions.binding import let

# Suffixes of a book's text file on a mirror, in priority order.
FILE_SUFFIXES = (".txt", "-8.txt", "-0.txt")

# Patterns that identify index page URLs, category links and shelf links.
INDEX_PAGE_MARKER = "Category:Bookshelf"
CATEGORY_PREFIX = "/wiki/Category"
SHELF_PATTERN = r"\A/wiki/[^\r\n]+\(Bookshelf\)"

# Site navigation categories that contain no shelves of their own.
EXCLUDED_CATEGORIES = (
    "Bookshelf",
    "Categories",
    "DE_B%C3%BCcherregal",
    "FR_Genre",
    "IT_Biblioteca",
    "PT_Prateleira",
)


def is_index_page(url: Column) -> Column:
    """Check whether ``url`` is one of the index pages that list all shelves."""
    return url.contains(INDEX_PAGE_MARKER)


def is_category_href(href: Column) -> Column:
    """Check whether a site-relative link points to a category not in ``EXCLUDED_CATEGORIES``."""
    excluded_hrefs = [f"{CATEGORY_PREFIX}:{name}" for name in EXCLUDED_CATEGORIES]
    return href.startswith(CATEGORY_PREFIX) & ~href.isin(excluded_hrefs)


def is_shelf_href(href: Column) -> Column:
    """Check whether a site-relative link points to a shelf."""
    return href.rlike(SHELF_PATTERN)


def is_shelf_url(url: Column, site: str) -> Column:
    """Check whether ``url`` is an absolute shelf URL on ``site``."""
    return url.startswith(site) & is_shelf_href(substr(url, lit(len(site) + 1)))


def absolute_url(href: Column, site: str) -> Column:
    """Prepend the site's base URL to a site-relative link, without normalising it."""
    return concat(lit(site), href)


def build_candidate_urls(book_id: Column, mirror_root: str) -> Column:
    """Build the candidate URLs for a book's file, in priority order.

    Each digit except the last is a directory, so book 123 is ``ROOT/1/2/123/123.txt``.
    Single-digit ids are stored under ``0``.
    """
    digits = book_id.cast("string")
    digit_dirs = regexp_replace(left(digits, length(digits) - 1), ".", "$0/")
    parent_dirs = when(book_id < 10, "0/").otherwise(digit_dirs)
    stem = concat(lit(f"{mirror_root}/"), parent_dirs, digits, lit("/"), digits)
    return let(
        stem,
        lambda path: array(*(concat(path, lit(suffix)) for suffix in FILE_SUFFIXES)),
    )


def parse_candidate_url(url: Column, mirror_root: str) -> Column:
    """Invert ``build_candidate_urls``: return a struct of book_id and priority (-1 if no match)."""

    def build_result(book_id: Column) -> Column:
        position = array_position(build_candidate_urls(book_id, mirror_root), url)
        return struct(
            book_id.alias("book_id"), (position.cast("int") - 1).alias("priority")
        )

    digits = regexp_extract(substring_index(url, "/", -1), r"\A[0-9]+", 0)
    return let(nullif(digits, lit("")).try_cast("long"), build_result)


def is_book_file_url(file_url: Column, book_id: Column) -> Column:
    """Check whether the URL ends with one of the book's file names, regardless of mirror."""
    file_names = (
        concat(lit("/"), book_id.cast("string"), lit(suffix))
        for suffix in FILE_SUFFIXES
    )
    return array_contains(
        array(*(file_url.endswith(name) for name in file_names)), True
    )
