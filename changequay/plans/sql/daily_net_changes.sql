WITH days AS (
    SELECT tableName, id, dt, count(*) AS n_versions,
           first(coalesce(__op, 'u') ORDER BY __source_ts_ms, __lsn) NOT IN ('c', 'r') AS was_there,
           NOT last(is_delete ORDER BY __source_ts_ms, __lsn) AS is_there,
           last(__lsn ORDER BY __source_ts_ms, __lsn) AS last_lsn
    FROM versions JOIN table_registry ON table_name = tableName
    GROUP BY ALL
)
SELECT tableName, id, dt, CASE WHEN NOT was_there THEN 'insert' WHEN is_there THEN 'update' ELSE 'delete' END AS net_op,
       n_versions, last_lsn
FROM days
WHERE was_there OR is_there
