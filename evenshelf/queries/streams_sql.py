"""DuckDB SQL for the final state of each streaming job after all input is processed."""

from evenshelf.queries.shared_sql import (
    CHANGED_TEXTS,
    CORPUS_INDEX,
    NEW_TEXT_INDEX,
    LATEST_PROBES,
    MANIFEST,
    QUERY_TERMS,
    QUEUED_ITEMS,
    STRIPPED_FILES,
    VALID_READINGS,
    packing,
    scores,
    build_query,
    build_term_count_ctes,
)

MANIFEST_SIZES = build_query(MANIFEST, "SELECT * FROM manifest_shelves")

MIRROR_STATE = build_query(
    LATEST_PROBES,
    "SELECT *, http_status IS NOT DISTINCT FROM 200 AS is_present FROM probes",
)

FILE_TERMS = build_query(
    STRIPPED_FILES,
    build_term_count_ctes("file", "SELECT 0, url, body FROM stripped"),
    "SELECT doc AS url, term, n, tf FROM file_counts",
)

DOCUMENT_FREQUENCIES = build_query(
    CORPUS_INDEX,
    """
SELECT term, count(*) AS df, min(loaded_at) AS first_seen,
    ln((SELECT count(*) FROM shelf_texts) / (1 + count(*))) AS idf
FROM corpus_counts JOIN shelf_texts ON entry_id = doc GROUP BY term""",
)

BEST_NEW_BOOKS = build_query(
    NEW_TEXT_INDEX,
    QUERY_TERMS,
    scores("later"),
    """
SELECT query_id, rank, doc AS entry_id, score FROM later_scores
WHERE rank <= 10 AND round(score, 9) > 0""",
)

BINS_ON_ARRIVAL = build_query(
    packing(QUEUED_ITEMS, order="item", capacity="5000000", max_bins="16"),
    "SELECT item AS item_id, scope AS queue_name, bin, load_after FROM packed",
)

CHANGED_SHELF_SIZES = build_query(
    CHANGED_TEXTS,
    """
SELECT shelf_url, count(*) AS n_books, coalesce(sum(strlen(body)), 0)::BIGINT AS n_bytes
FROM changed_texts GROUP BY shelf_url""",
)

HOURLY_LOADS = build_query(
    VALID_READINGS,
    """
SELECT transformer_id, to_timestamp(floor(epoch(read_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_readings, sum(wh)::BIGINT AS total_wh
FROM readings GROUP BY ALL""",
)
