WITH placed AS (
    SELECT *, (floor(__source_ts_ms / 900000)::BIGINT - unnest([0, 1, 2, 3])) * 900000 AS window_start_ms
    FROM registered_changes
)
SELECT tableName, window_start_ms, count(*) AS n_changes, count(*) FILTER (is_delete) AS n_deletes,
       sum(n_bytes)::BIGINT AS n_bytes
FROM placed
GROUP BY ALL
