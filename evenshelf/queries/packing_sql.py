"""DuckDB reference SQL for the bin packing queries."""

from evenshelf.queries.shared_sql import QUEUED_ITEMS, packing, build_query

_SELECT_ITEM_BINS = (
    "SELECT item AS item_id, scope AS queue_name, weight, bin FROM packed"
)

BINS_BY_CAPACITY = build_query(packing(QUEUED_ITEMS), _SELECT_ITEM_BINS)

BINS_IN_ARRIVAL_ORDER = build_query(
    packing(QUEUED_ITEMS, order="queued_at, item", capacity="5000000"),
    _SELECT_ITEM_BINS,
)

BINS_IN_LANES = build_query(
    packing(
        f"""SELECT item, weight, queued_at,
                struct_pack(name := q.scope, lane := place // 256) AS scope
            FROM (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY queued_at, item) - 1
                      AS place
                  FROM ({QUEUED_ITEMS})) q""",
        order="queued_at, item",
        capacity="5000000",
    ),
    """
SELECT item AS item_id, scope.name AS queue_name, weight,
    (dense_rank() OVER (PARTITION BY scope.name ORDER BY scope.lane, bin) - 1)::INT AS bin
FROM packed""",
)

BINS_BY_WORKER_COUNT = build_query(
    packing(QUEUED_ITEMS, max_bins="16"), _SELECT_ITEM_BINS
)

BIN_SUMMARY = build_query(
    packing(QUEUED_ITEMS, capacity="5000000"),
    """
bins AS (
    SELECT scope, max(bin) + 1 AS bin_count, unnest(range(max(bin) + 1))::INT AS bin
    FROM packed GROUP BY scope)""",
    """
SELECT scope AS queue_name, bin, coalesce(sum(weight), 0)::BIGINT AS bin_load,
    count(item) AS n_items,
    coalesce(list(item ORDER BY step) FILTER (item IS NOT NULL), []) AS item_ids, bin_count
FROM bins LEFT JOIN packed USING (scope, bin) GROUP BY ALL""",
)
