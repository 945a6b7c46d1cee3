"""DuckDB SQL for the term and TF-IDF weight reports."""

from evenshelf.queries.shared_sql import (
    BOOK_INDEX,
    CORPUS_INDEX,
    NEW_TEXT_INDEX,
    SHELF_INDEX,
    build_query,
)

TOKENS_AND_TERMS = build_query(
    """
split AS (
    SELECT entry_id,
        (SELECT coalesce(list(rule_text), []) FROM text_rules WHERE rule_kind = 'stop_word')
            AS stops,
        list_transform(regexp_extract_all(coalesce(body, ''), '[A-Za-z0-9_]+'),
            lambda token: lower(token)) AS words
    FROM shelf_texts)""",
    """
SELECT entry_id, coalesce(array_to_string(words, ' '), '') AS tokens,
    coalesce(array_to_string(kept, ' '), '') AS terms, len(words) AS n_tokens, len(kept) AS n_terms
FROM (SELECT *, list_filter(words, lambda word: NOT list_contains(stops, word)) AS kept
      FROM split)""",
)

TERM_FREQUENCIES = build_query(
    CORPUS_INDEX, "SELECT doc AS entry_id, term, n, tf FROM corpus_counts"
)

VOCABULARY = build_query(
    CORPUS_INDEX,
    """
SELECT term, count(*) AS df, ln((SELECT count(*) FROM shelf_texts) / (1 + count(*))) AS idf
FROM corpus_counts GROUP BY term""",
)

SHELF_VOCABULARY_SIZES = build_query(
    SHELF_INDEX,
    """
SELECT doc AS shelf_url, coalesce(sum(n), 0)::BIGINT AS n_terms, count(term) AS vocabulary
FROM shelves_docs LEFT JOIN shelves_counts USING (doc) GROUP BY doc""",
)

CORPUS_WEIGHTS = build_query(
    CORPUS_INDEX, "SELECT doc AS entry_id, term, weight, rank FROM corpus"
)

WEIGHTS_WITHIN_SHELVES = build_query(
    BOOK_INDEX,
    "SELECT doc AS entry_id, term, scope AS shelf_url, weight, rank FROM books",
)

WEIGHTS_ACROSS_SHELVES = build_query(
    SHELF_INDEX, "SELECT doc AS shelf_url, term, weight, rank FROM shelves"
)

UNIT_WEIGHTS = build_query(
    CORPUS_INDEX,
    """
SELECT doc AS entry_id, term,
    coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY doc)), 0), 0)
        AS unit_weight
FROM corpus""",
)

NEW_TEXT_WEIGHTS = build_query(
    NEW_TEXT_INDEX,
    "SELECT doc AS entry_id, term, weight, df IS NULL AS unseen FROM later",
)

POSTING_BLOCKS = build_query(
    CORPUS_INDEX,
    """
SELECT term, (place // 128)::INT AS block, count(*)::INT AS n_postings, min(doc) AS first_entry,
    max(doc) AS last_entry, max(weight) AS max_weight
FROM (SELECT *, row_number() OVER (PARTITION BY term ORDER BY doc) - 1 AS place FROM corpus)
GROUP BY ALL""",
)

RECORD_SUMMARIES = build_query(
    BOOK_INDEX,
    """
SELECT entry_id, shelf_url, title, count(term)::INT AS n_terms, arg_min(term, rank) AS top_term,
    coalesce(sum(abs(weight)), 0) AS abs_weight
FROM shelf_texts LEFT JOIN books ON doc = entry_id GROUP BY ALL""",
)
