WITH calendar AS (
    SELECT unnest(['accounts', 'shipments']) AS tableName, DATE '2025-03-02' + n::INT AS day FROM range(29) AS r(n)
), timeline AS (
    SELECT tableName, id, dt, __source_ts_ms, __lsn, is_delete FROM versions
    UNION ALL
    SELECT tableName, id, DATE '0001-01-01', NULL, NULL, false FROM exported_rows
), day_ends AS (
    SELECT c.tableName, day, id, last(is_delete ORDER BY __source_ts_ms NULLS FIRST, __lsn) AS is_deleted
    FROM calendar AS c LEFT JOIN timeline AS t ON t.tableName = c.tableName AND t.dt <= c.day
    GROUP BY ALL
), counts AS (SELECT tableName, day AS dt, count(*) FILTER (NOT is_deleted) AS n_live FROM day_ends GROUP BY ALL)
SELECT *, n_live - lag(n_live) OVER (PARTITION BY tableName ORDER BY dt) AS net_change
FROM counts
QUALIFY dt >= '2025-03-03'
