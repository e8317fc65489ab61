WITH judged AS (
    SELECT f.*, coalesce(DATE '2025-03-03' - dt > retention_days, false) AS is_expired
    FROM landed_files AS f LEFT JOIN table_registry ON table_name = tableName
    WHERE tableName IS NOT NULL
)
SELECT tableName, dt, is_expired, count(*) AS n_files_before, count(*) FILTER (NOT is_expired) AS n_files_after,
       sum(if(is_expired, 0, n_lines))::BIGINT AS n_lines_after
FROM judged
GROUP BY ALL
