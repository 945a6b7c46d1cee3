"""DuckDB reference SQL for the shelf-level queries."""

from evenshelf.queries.shared_sql import CHANGED_TEXTS, index, build_query

_SHELF_BOOKS_CTE = """
holdings AS (
    SELECT shelf_url, book_id, count(*) OVER (PARTITION BY shelf_url) AS size
    FROM (SELECT DISTINCT shelf_url, book_id FROM shelf_texts))"""

TITLE_MAP_ENTRIES = """
SELECT shelf_url, book_id, last(title ORDER BY pos, entry_id) AS title,
    count(*) OVER (PARTITION BY shelf_url) AS map_size
FROM shelf_texts GROUP BY shelf_url, book_id"""

SHELF_OVERLAP = build_query(
    _SHELF_BOOKS_CTE,
    """
SELECT a.shelf_url AS shelf_a, b.shelf_url AS shelf_b, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM holdings a JOIN holdings b USING (book_id) WHERE a.shelf_url < b.shelf_url
GROUP BY a.shelf_url, b.shelf_url, a.size, b.size""",
)

SHELF_COMPONENTS = build_query(
    _SHELF_BOOKS_CTE,
    """
linked AS (
    SELECT DISTINCT a.shelf_url AS near, b.shelf_url AS far
    FROM holdings a JOIN holdings b USING (book_id)),
reach(shelf_url, near) AS (
    SELECT near, far FROM linked UNION SELECT shelf_url, far FROM reach JOIN linked USING (near)),
named AS (SELECT shelf_url, min(near) AS family FROM reach GROUP BY shelf_url)""",
    """
SELECT shelf_url, family, n_shelves, n_books
FROM named JOIN (
    SELECT family, count(DISTINCT shelf_url) AS n_shelves, count(DISTINCT book_id) AS n_books
    FROM named JOIN holdings USING (shelf_url) GROUP BY family) USING (family)""",
)

ENTRIES_OF_CHANGED_SHELVES = """
SELECT entry_id, shelf_url, pos, book_id, title
FROM shelf_texts SEMI JOIN text_changes USING (shelf_url)"""

MERGED_TEXTS = build_query(CHANGED_TEXTS, "SELECT * FROM changed_texts")

_UPDATED_BOOK_INDEX_CTES = index(
    "books", "SELECT shelf_url, entry_id, body FROM changed_texts"
)

REFRESHED_WEIGHTS = build_query(
    CHANGED_TEXTS,
    _UPDATED_BOOK_INDEX_CTES,
    """
touched AS (
    SELECT shelf_url FROM shelf_texts SEMI JOIN winners USING (entry_id)
    UNION SELECT shelf_url FROM changed_texts WHERE origin <> 'kept')""",
    """
SELECT doc AS entry_id, term, scope AS shelf_url, weight, scope IN (FROM touched) AS rebuilt
FROM books""",
)

REFRESHED_SHELF_WEIGHTS = build_query(
    CHANGED_TEXTS,
    index(
        "shelves",
        "SELECT 0, shelf_url, string_agg(body, ' ') FROM changed_texts GROUP BY 2",
    ),
    "SELECT doc AS shelf_url, term, weight, rank FROM shelves",
)

CURRENT_BOOK_SUMMARIES = build_query(
    CHANGED_TEXTS,
    _UPDATED_BOOK_INDEX_CTES,
    """
SELECT entry_id, shelf_url, title, count(term)::INT AS n_terms,
    coalesce(sum(abs(weight)), 0) AS abs_weight, min(term) FILTER (rank = 1) AS top_term
FROM changed_texts LEFT JOIN books ON doc = entry_id GROUP BY ALL""",
)
