"""DuckDB reference SQL for the manifest and book file queries."""

from evenshelf.queries.shared_sql import (
    DECODED_FILES,
    ID_LISTS,
    MANIFEST,
    STRIPPED_FILES,
    build_file_resolution_ctes,
    build_query,
)

MANIFEST_ENTRIES = build_query(
    MANIFEST, "SELECT shelf_url, pos, book_id, title, file_url, line_bytes FROM entries"
)

LISTED_IDS = build_query(ID_LISTS, "SELECT shelf_url, pos, book_id FROM listed_ids")

MANIFEST_AUDIT = build_query(
    MANIFEST,
    r"""
findings AS (
    SELECT line_id, m.shelf_url, count(book_id) AS n_entries,
        count(book_id) - count(DISTINCT book_id) AS n_repeats,
        count(*) FILTER (NOT regexp_matches(file_url, '/' || book_id || '(-8|-0)?\.txt$'))
            AS n_mispaired,
        count(book_id) - count(raw_bytes) AS n_failed, m.line_bytes AS stated_bytes,
        coalesce(sum(octet_length(raw_bytes)), 0)::BIGINT AS actual_bytes
    FROM manifest m LEFT JOIN entries USING (line_id) LEFT JOIN book_files ON url = file_url
    GROUP BY ALL)""",
    """
SELECT line_id, shelf_url IS NOT NULL AS well_formed, findings.* EXCLUDE (line_id)
FROM manifest_lines LEFT JOIN findings USING (line_id)""",
)

MANIFEST_REPAIRS = build_query(
    MANIFEST,
    build_file_resolution_ctes("entries"),
    """
SELECT line_id, pos, book_id, e.file_url AS old_url, f.file_url AS new_url, n_bytes,
    CASE WHEN new_url IS NULL THEN 'dropped' WHEN new_url = old_url THEN 'kept' ELSE 'replaced' END
        AS action
FROM entries e LEFT JOIN files f USING (book_id)""",
)

FIRST_TITLES = build_query(
    MANIFEST,
    ID_LISTS,
    """
SELECT book_id, coalesce(known, 'unknown') AS title, known IS NOT NULL AS found
FROM (SELECT DISTINCT book_id FROM listed_ids)
LEFT JOIN (SELECT book_id, first(title ORDER BY line_id, pos) AS known FROM entries GROUP BY ALL)
    USING (book_id)""",
)

LOADED_TEXTS = build_query(
    MANIFEST,
    DECODED_FILES,
    """
SELECT file_url, n_entries,
    CASE WHEN url IS NULL THEN 'missing' WHEN raw_text IS NULL THEN 'unreadable' ELSE 'loaded' END
        AS outcome,
    raw_text
FROM (SELECT file_url, count(*) AS n_entries FROM entries GROUP BY file_url)
LEFT JOIN decoded ON url = file_url""",
)

BOOK_BODIES = build_query(STRIPPED_FILES, "SELECT * FROM stripped")
