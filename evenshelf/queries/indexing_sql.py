"""DuckDB SQL for the main indexing job's reports."""

from evenshelf.queries.catalog_sql import CATALOG_ENTRIES
from evenshelf.queries.layout_sql import PACKED_SHELVES, STORED_FILES
from evenshelf.queries.shared_sql import (
    MANIFEST,
    STRIPPED_FILES,
    index,
    build_query,
    build_term_count_ctes,
)

_LOADED_ENTRIES_CTES = f"""{MANIFEST}, {STRIPPED_FILES},
loaded AS (
    SELECT line_id || ':' || pos AS doc, shelf_url, book_id, file_url, body
    FROM entries LEFT JOIN stripped ON url = file_url)"""

_BOOK_INDEX_CTES = index("books", "SELECT shelf_url, doc, body FROM loaded")

BOOK_WEIGHTS = build_query(
    _LOADED_ENTRIES_CTES,
    _BOOK_INDEX_CTES,
    """
SELECT shelf_url, book_id, file_url, term, count(*) AS copies, max(weight) AS weight
FROM books JOIN loaded USING (doc) GROUP BY ALL""",
)

_SHELF_INDEX_CTES = index(
    "shelves",
    """SELECT 0, shelf_url, string_agg(body, ' ')
       FROM manifest_shelves LEFT JOIN loaded USING (shelf_url) GROUP BY shelf_url""",
)

SHELF_WEIGHTS = build_query(
    _LOADED_ENTRIES_CTES,
    _SHELF_INDEX_CTES,
    "SELECT doc AS shelf_url, term, weight FROM shelves",
)

CRAWLED_BOOK_WEIGHTS = build_query(
    CATALOG_ENTRIES,
    STRIPPED_FILES,
    """
loaded AS (
    SELECT pos || ':' || shelf_url AS doc, shelf_url, book_id, body,
        (row_number() OVER (PARTITION BY shelf_url ORDER BY pos) - 1)::INT AS place
    FROM catalog LEFT JOIN stripped ON url = file_url WHERE file_url IS NOT NULL)""",
    _BOOK_INDEX_CTES,
    "SELECT shelf_url, place AS pos, term, book_id, weight FROM books JOIN loaded USING (doc)",
)

SHELF_TOTALS = build_query(
    _LOADED_ENTRIES_CTES,
    _BOOK_INDEX_CTES,
    """
SELECT shelf_url, n_books AS n_docs,
    (SELECT count(*) FROM loaded l WHERE l.shelf_url = s.shelf_url AND body IS NULL) AS n_failed,
    (SELECT count(*) FROM books WHERE scope = s.shelf_url) AS n_weights,
    (SELECT coalesce(sum(abs(weight)), 0) FROM books WHERE scope = s.shelf_url) AS abs_weight
FROM manifest_shelves s""",
)

SHELF_TOTALS_BY_MODE = f"""
SELECT unnest(['skew', 'partition', 'pack']) AS mode, * FROM ({SHELF_TOTALS})"""

BOOK_LOAD_STATUSES = build_query(
    MANIFEST,
    STRIPPED_FILES,
    build_term_count_ctes("file", "SELECT 0, url, body FROM stripped"),
    """
SELECT shelf_url, book_id, file_url, copies,
    (SELECT coalesce(sum(n), 0) FROM file_counts WHERE doc = file_url)::BIGINT AS n_terms,
    CASE WHEN url IS NULL THEN 'missing' WHEN body IS NULL THEN 'unreadable'
        WHEN NOT has_start THEN 'no_start' WHEN url NOT IN (SELECT doc FROM file_counts)
        THEN 'no_terms' WHEN NOT has_end THEN 'no_end' ELSE 'ok' END AS outcome
FROM (SELECT shelf_url, book_id, file_url, count(*) AS copies FROM entries GROUP BY ALL)
LEFT JOIN stripped ON url = file_url""",
)

SHELF_RECORD_SUMMARIES = build_query(
    _LOADED_ENTRIES_CTES,
    _SHELF_INDEX_CTES,
    """
SELECT shelf_url, count(term)::INT AS n_terms,
    coalesce(list(term ORDER BY rank) FILTER (term IS NOT NULL), []) AS terms,
    max(weight) AS max_weight, coalesce(sum(abs(weight)), 0) AS abs_weight
FROM manifest_shelves LEFT JOIN shelves ON doc = shelf_url GROUP BY shelf_url""",
)

# Under hash partitioning, partition_id depends on Spark's hash function, so it is null here.
LOAD_WORKLOAD = build_query(
    MANIFEST,
    STRIPPED_FILES,
    PACKED_SHELVES,
    STORED_FILES,
    build_term_count_ctes("file", "SELECT 0, url, body FROM stripped"),
    """
work AS (
    SELECT file_name, entries.shelf_url, count(*) AS n_docs,
        count(*) - count(raw_bytes) AS n_failed,
        coalesce(sum(octet_length(raw_bytes)), 0)::BIGINT AS loaded_bytes,
        coalesce(sum(n), 0)::BIGINT AS n_terms
    FROM entries JOIN manifest USING (line_id) LEFT JOIN book_files ON url = file_url
    LEFT JOIN (SELECT doc, sum(n) AS n FROM file_counts GROUP BY doc) ON doc = file_url
    GROUP BY ALL)""",
    """
SELECT unnest(['skew', 'partition', 'pack']) AS mode, file_name, shelf_url,
    unnest([number, NULL, bin])::INT AS partition_id, n_docs, n_failed, loaded_bytes, n_terms
FROM work JOIN stored USING (file_name) JOIN packed ON item = shelf_url""",
)
