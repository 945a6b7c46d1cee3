"""DuckDB reference SQL for the meter reading queries."""

from evenshelf.queries.shared_sql import (
    METER_SPLIT_TIME,
    VALID_READINGS,
    packing,
    build_query,
)

SCREENED_READINGS = build_query(
    VALID_READINGS,
    """
SELECT meter_id, read_at, transformer_id, wh / 1000 AS kwh, temp_c,
    received_at > read_at + INTERVAL 2 HOUR AS is_late
FROM readings""",
)

DAY_PROFILES = build_query(
    VALID_READINGS,
    """
SELECT meter_id, (read_at AT TIME ZONE 'UTC')::DATE AS read_date,
    list(wh ORDER BY read_at) AS wh_values, count(*)::INT AS n_readings, sum(wh)::BIGINT AS total_wh
FROM readings GROUP BY ALL""",
)

NETWORK_TOTALS = build_query(
    VALID_READINGS,
    """
SELECT (SELECT count(*) FROM meter_readings) AS n_delivered, count(*) AS n_valid,
    count(DISTINCT meter_id) AS n_meters, count(DISTINCT transformer_id) AS n_transformers,
    sum(wh)::BIGINT AS total_wh, max(wh) AS max_wh, min(read_at) AS first_read,
    max(read_at) AS last_read
FROM readings""",
)

PEAK_LOADS = build_query(
    VALID_READINGS,
    """
loads AS (SELECT transformer_id, read_at, sum(wh)::BIGINT AS wh FROM readings GROUP BY ALL),
peaks AS (
    SELECT transformer_id, max(wh) AS peak_wh, first(read_at ORDER BY wh DESC, read_at) AS peak_at,
        list_reduce(list([wh, wh]::DOUBLE[] ORDER BY read_at), lambda so_far, next: [
            0.7 * so_far[1] + 0.3 * next[1],
            greatest(so_far[2], 0.7 * so_far[1] + 0.3 * next[1])])[2] AS smoothed_peak
    FROM loads GROUP BY transformer_id)""",
    """
SELECT * FROM (
    SELECT transformer_id, count(*) AS n_readings, count(DISTINCT meter_id) AS n_meters
    FROM readings GROUP BY transformer_id)
JOIN peaks USING (transformer_id)""",
)

_MODEL_TRIAL_CTES = f"""{VALID_READINGS},
usable AS (
    SELECT *, hour(read_at AT TIME ZONE 'UTC') AS hour_of_day, read_at < {METER_SPLIT_TIME} AS trains
    FROM readings WHERE temp_c IS NOT NULL),
fits AS (
    SELECT transformer_id, count(*) AS n_train, avg(wh) AS mean,
        min(temp_c) < max(temp_c) AS varies,
        regr_slope(wh, temp_c) AS slope, regr_intercept(wh, temp_c) AS intercept
    FROM usable WHERE trains GROUP BY ALL),
hours AS (
    SELECT transformer_id, hour_of_day, avg(wh) AS at_hour FROM usable WHERE trains GROUP BY ALL),
predictions AS (
    SELECT transformer_id, n_train, wh, unnest(['mean', 'hour', 'temperature']) AS model,
        unnest([mean, coalesce(at_hour, mean), if(varies, intercept + slope * temp_c, mean)])
            AS guess
    FROM usable JOIN fits USING (transformer_id) LEFT JOIN hours USING (transformer_id, hour_of_day)
    WHERE NOT trains),
errors AS (
    SELECT transformer_id, model, n_train, count(*) AS n_test, sqrt(avg((wh - guess) ** 2)) AS rmse
    FROM predictions GROUP BY ALL),
trials AS (
    SELECT *, row_number() OVER (PARTITION BY transformer_id ORDER BY round(rmse, 6), model) = 1
        AS is_best
    FROM errors)"""

MODEL_SCORES = build_query(_MODEL_TRIAL_CTES, "SELECT * FROM trials")

PREDICTED_READINGS = build_query(
    _MODEL_TRIAL_CTES,
    """
SELECT meter_id, read_at, transformer_id, wh, model,
    CASE model WHEN 'mean' THEN mean WHEN 'hour' THEN coalesce(at_hour, mean)
        WHEN 'temperature' THEN if(varies, intercept, mean) + if(varies, slope, 0) * temp_c
    END AS predicted_wh
FROM (SELECT *, hour(read_at AT TIME ZONE 'UTC') AS hour_of_day FROM readings)
LEFT JOIN (SELECT transformer_id, model FROM trials WHERE is_best) USING (transformer_id)
LEFT JOIN fits USING (transformer_id) LEFT JOIN hours USING (transformer_id, hour_of_day)""",
)

MAX_LOADS_BY_BIN_COUNT = build_query(
    packing(
        """SELECT unnest([2, 4, 6, 8, 12, 16, 32, 64]) AS scope, transformer_id AS item,
               count(*) AS weight
           FROM meter_readings WHERE transformer_id IS NOT NULL GROUP BY transformer_id""",
        max_bins="scope",
    ),
    """
SELECT scope AS n, max(bin) + 1 AS n_bins, max(load_after) AS peak_load,
    greatest(max(weight), ceil(sum(weight) / scope))::BIGINT AS lower_bound
FROM packed GROUP BY scope""",
)

TRANSFORMER_SLICES = build_query(
    packing(
        """SELECT transformer_id AS scope, meter_id AS item, count(*) AS weight
           FROM meter_readings WHERE transformer_id IS NOT NULL GROUP BY ALL""",
        capacity="greatest(ceil(sum(weight) OVER () / 64), max(weight) OVER ())",
    ),
    """
SELECT scope AS transformer_id, item AS meter_id, weight AS n_rows, bin AS slice,
    max(bin) OVER (PARTITION BY scope) + 1 AS n_slices
FROM packed""",
)
