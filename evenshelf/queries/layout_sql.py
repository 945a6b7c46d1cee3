"""DuckDB SQL for the skew and partition assignment reports."""

from evenshelf.queries.shared_sql import (
    LIBRARY_SPLIT_TIME,
    MANIFEST,
    packing,
    build_query,
)

_BLENDED_WEIGHT_EXPR = """coalesce(n_books / nullif(max(n_books) OVER (), 0), 0)
    + coalesce(n_bytes / nullif(max(n_bytes) OVER (), 0), 0)"""

_SHELF_SIZES_CTE = """
sizes AS (
    SELECT shelf_url, count(*) AS n_books, coalesce(sum(strlen(body)), 0)::BIGINT AS n_bytes
    FROM shelf_texts GROUP BY shelf_url)"""

_LATEST_SLOTS_CTE = """
last_slots AS (
    SELECT shelf_url, last(slot ORDER BY started_at, timing_id) AS slot
    FROM shelf_timings WHERE slot BETWEEN 0 AND 15 GROUP BY shelf_url)"""


def _build_cost_model_ctes(timings_sql: str) -> str:
    return f"""
moments AS (
    SELECT avg(n_books) AS books, avg(n_bytes) AS size, avg(millis) AS millis,
        var_pop(n_books) AS bb, var_pop(n_bytes) AS ss, covar_pop(n_books, n_bytes) AS bs,
        covar_pop(n_books, millis) AS bm, covar_pop(n_bytes, millis) AS sm
    FROM ({timings_sql}) WHERE n_books IS NOT NULL AND n_bytes IS NOT NULL AND millis >= 0),
cost AS (
    SELECT (bm * ss - sm * bs) / nullif(bb * ss - bs * bs, 0) AS per_book,
        (sm * bb - bm * bs) / nullif(bb * ss - bs * bs, 0) AS per_byte,
        millis - per_book * books - per_byte * size AS base
    FROM moments)"""


_PREDICTED_MILLIS_EXPR = (
    "(SELECT base + per_book * n_books + per_byte * n_bytes FROM cost)"
)

SHELF_WEIGHTS = build_query(
    MANIFEST,
    f"""
SELECT shelf_url, n_books, n_bytes, {_BLENDED_WEIGHT_EXPR} AS blended,
    n_books / 1341 + n_bytes / 293570894 AS blended_fixed
FROM manifest_shelves""",
)

MAX_LOADS_BY_WEIGHTING = build_query(
    MANIFEST,
    packing(
        f"""SELECT unnest(['books', 'bytes', 'blended']) AS scope, shelf_url AS item,
                unnest([n_books, n_bytes, blended]) AS weight
            FROM (SELECT *, {_BLENDED_WEIGHT_EXPR} AS blended FROM manifest_shelves)""",
        max_bins="16",
    ),
    """
SELECT scope AS weighting, count(*)::INT AS n_bins, max(books)::BIGINT AS peak_books,
    max(size)::BIGINT AS peak_bytes
FROM (SELECT scope, bin, sum(n_books) AS books, sum(n_bytes) AS size
      FROM packed JOIN manifest_shelves ON shelf_url = item GROUP BY ALL)
GROUP BY scope""",
)

PACKED_SHELVES = packing(
    f"SELECT 0 AS scope, shelf_url AS item, {_BLENDED_WEIGHT_EXPR} AS weight FROM manifest_shelves",
    max_bins="16",
)

STORED_FILES = """
stored AS (
    SELECT file_name, row_number() OVER (ORDER BY file_name) - 1 AS number
    FROM manifest_lines GROUP BY file_name)"""

PARTITION_LOADS = build_query(
    MANIFEST,
    PACKED_SHELVES,
    STORED_FILES,
    """
placed AS (
    SELECT 'stored' AS layout, number, shelf_url, written, line_bytes
    FROM stored LEFT JOIN manifest USING (file_name)
    UNION ALL
    SELECT 'packed', number, shelf_url, written, line_bytes
    FROM range(16) r(number)
    LEFT JOIN packed ON bin = number LEFT JOIN manifest ON shelf_url = item),
loads AS (
    SELECT layout, number::INT AS partition_id, count(DISTINCT shelf_url) AS n_shelves,
        coalesce(sum(len(written)), 0)::BIGINT AS n_books,
        coalesce(sum(line_bytes), 0)::BIGINT AS n_bytes
    FROM placed GROUP BY ALL)""",
    """
SELECT *, max(n_bytes) OVER whole / nullif(avg(n_bytes) OVER whole, 0) AS imbalance
FROM loads WINDOW whole AS (PARTITION BY layout)""",
)

SKEW_PROFILE = build_query(
    _SHELF_SIZES_CTE,
    """
SELECT measure, count(*) AS n_shelves, sum(size)::BIGINT AS total, median(size) AS median,
    max(size) AS largest, first(shelf_url ORDER BY size DESC, shelf_url) AS largest_shelf,
    max(size) / nullif(avg(size), 0) AS max_to_mean,
    ceil(sum(size) / nullif(max(size), 0))::BIGINT AS useful_partitions
FROM (SELECT shelf_url, unnest(['books', 'bytes']) AS measure, unnest([n_books, n_bytes]) AS size
      FROM sizes)
GROUP BY measure""",
)

BALANCED_PARTITIONS = build_query(
    _SHELF_SIZES_CTE,
    packing(
        f"SELECT 0 AS scope, shelf_url AS item, {_BLENDED_WEIGHT_EXPR} AS weight FROM sizes",
        max_bins="16",
    ),
    """
SELECT entry_id, shelf_url, bin AS partition_id FROM shelf_texts JOIN packed ON item = shelf_url""",
)

ASSIGNED_PARTITIONS = build_query(
    _LATEST_SLOTS_CTE,
    """
SELECT entry_id, shelf_url, slot AS partition_id
FROM shelf_texts LEFT JOIN last_slots USING (shelf_url)""",
)

EXTENDED_ASSIGNMENT = build_query(
    _SHELF_SIZES_CTE,
    _LATEST_SLOTS_CTE,
    """
known AS (SELECT shelf_url, n_bytes, slot FROM sizes JOIN last_slots USING (shelf_url)),
newcomers AS (
    SELECT shelf_url, n_bytes, row_number() OVER (ORDER BY n_bytes DESC, shelf_url) AS step
    FROM sizes ANTI JOIN last_slots USING (shelf_url)),
walk(step, slot, loads) AS (
    SELECT 0::BIGINT, 0, list(held ORDER BY slot)
    FROM (SELECT slot, coalesce(sum(n_bytes), 0) AS held
          FROM range(16) r(slot) LEFT JOIN known USING (slot) GROUP BY slot)
    UNION ALL
    SELECT step, chosen - 1, loads[:chosen - 1] || [loads[chosen] + n_bytes] || loads[chosen + 1:]
    FROM (SELECT n.step, n_bytes, loads,
              17 - list_position(list_reverse(loads), list_min(loads)) AS chosen
          FROM walk w JOIN newcomers n ON n.step = w.step + 1))""",
    """
SELECT *, false AS is_new FROM known
UNION ALL SELECT shelf_url, n_bytes, slot, true FROM newcomers JOIN walk USING (step)""",
)

STRAGGLERS = build_query(
    """
workers AS (
    SELECT run_id, layout, slot, count(*) AS n_attempts,
        count(*) FILTER (millis IS NULL OR millis < 0) AS n_failed,
        coalesce(sum(n_books) FILTER (millis >= 0), 0)::BIGINT AS n_books,
        coalesce(sum(n_bytes) FILTER (millis >= 0), 0)::BIGINT AS n_bytes,
        coalesce(sum(millis) FILTER (millis >= 0), 0)::BIGINT AS busy_millis
    FROM shelf_timings GROUP BY run_id, layout, slot)""",
    """
SELECT *, busy_millis / nullif(avg(busy_millis) OVER run, 0) AS busy_to_mean,
    row_number() OVER (run ORDER BY busy_millis DESC, slot) = 1 AS is_straggler
FROM workers WINDOW run AS (PARTITION BY run_id, layout)""",
)

PREDICTED_MILLIS = build_query(
    _build_cost_model_ctes(
        f"FROM shelf_timings WHERE started_at < {LIBRARY_SPLIT_TIME}"
    ),
    f"""
SELECT timing_id, shelf_url, {_PREDICTED_MILLIS_EXPR} AS predicted_millis FROM shelf_timings
WHERE started_at >= {LIBRARY_SPLIT_TIME} AND n_books IS NOT NULL AND n_bytes IS NOT NULL""",
)

EXPECTED_MILLIS = build_query(
    _SHELF_SIZES_CTE,
    _build_cost_model_ctes("FROM shelf_timings"),
    f"SELECT *, greatest(ceil({_PREDICTED_MILLIS_EXPR}), 1)::BIGINT AS expected_millis FROM sizes",
)

LEARNED_SHELF_WEIGHTS = build_query(
    MANIFEST,
    _build_cost_model_ctes(
        f"FROM shelf_timings WHERE started_at < {LIBRARY_SPLIT_TIME}"
    ),
    f"""
SELECT shelf_url, if(millis IS NULL, blended, greatest(millis, 0)) AS weight
FROM (SELECT shelf_url, {_PREDICTED_MILLIS_EXPR} AS millis, {_BLENDED_WEIGHT_EXPR} AS blended FROM manifest_shelves)""",
)
