WITH paused AS (
    SELECT *, __source_ts_ms - lag(__source_ts_ms) OVER (PARTITION BY tableName, id ORDER BY __source_ts_ms) AS pause_ms
    FROM registered_changes
    WHERE id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY tableName, id ORDER BY __source_ts_ms) AS burst
    FROM paused
)
SELECT tableName, id, min(__source_ts_ms) AS first_ms, max(__source_ts_ms) AS last_ms, count(*) AS n_changes,
       bool_or(is_delete) AS has_delete
FROM numbered
GROUP BY tableName, id, burst
