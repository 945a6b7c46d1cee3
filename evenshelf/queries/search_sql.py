"""DuckDB reference SQL for the search queries."""

from evenshelf.queries.shared_sql import (
    BOOK_INDEX,
    CHANGED_TEXTS,
    CORPUS_INDEX,
    QUERY_TERMS,
    SHELF_INDEX,
    index,
    scores,
    build_query,
)

_BOOK_SCORE_CTES = f"{BOOK_INDEX}, {QUERY_TERMS}, {scores('books')}"

ALL_BOOK_SCORES = build_query(
    _BOOK_SCORE_CTES,
    """
SELECT query_id, entry_id, shelf_url, title, score
FROM books_scores JOIN shelf_texts ON entry_id = doc""",
)

BEST_BOOK_PER_SHELF = build_query(
    _BOOK_SCORE_CTES,
    """
SELECT query_id, shelf_url, entry_id, title, score
FROM books_scores JOIN shelf_texts ON entry_id = doc WHERE rank = 1""",
)

BEST_BOOK_PER_CHANGED_SHELF = build_query(
    CHANGED_TEXTS,
    index("books", "SELECT shelf_url, entry_id, body FROM changed_texts"),
    QUERY_TERMS,
    scores("books"),
    """
SELECT query_id, shelf_url, entry_id, title, score
FROM books_scores JOIN changed_texts ON entry_id = doc WHERE rank = 1""",
)

BEST_SHELVES = build_query(
    SHELF_INDEX,
    QUERY_TERMS,
    scores("shelves"),
    "SELECT query_id, rank, doc AS shelf_url, score FROM shelves_scores WHERE rank <= 10",
)

BEST_BOOKS = build_query(
    CORPUS_INDEX,
    QUERY_TERMS,
    scores("corpus"),
    "SELECT query_id, rank, doc AS entry_id, score, n_matched FROM corpus_scores WHERE rank <= 10",
)

BEST_BOOKS_OF_BEST_SHELVES = build_query(
    _BOOK_SCORE_CTES,
    SHELF_INDEX,
    scores("shelves"),
    """
SELECT s.query_id, s.rank AS shelf_rank, b.rank AS book_rank, s.doc AS shelf_url,
    s.score AS shelf_score, b.doc AS entry_id, b.score AS book_score
FROM shelves_scores s JOIN books_scores b ON b.query_id = s.query_id AND b.scope = s.doc
WHERE s.rank <= 3 AND b.rank <= 3""",
)

TERM_COVERAGE = build_query(
    BOOK_INDEX,
    QUERY_TERMS,
    """
SELECT doc AS query_id, term, n::INT AS n_in_query,
    (SELECT count(*) FROM books_counts b WHERE b.term = q.term) AS n_holding,
    (SELECT count(*) FROM books b WHERE b.term = q.term) AS n_kept,
    (SELECT count(*) FROM books b WHERE b.term = q.term AND weight > 0) AS n_positive
FROM query_counts q""",
)
