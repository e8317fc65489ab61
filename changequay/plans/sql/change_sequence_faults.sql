WITH steps AS (
    SELECT v.*, coalesce(NOT lag(is_delete) OVER in_order, e.id IS NOT NULL) AS was_there
    FROM versions AS v LEFT JOIN exported_rows AS e ON e.tableName = v.tableName AND e.id = v.id
    WHERE v.tableName IN ('accounts', 'shipments')
    WINDOW in_order AS (PARTITION BY v.tableName, v.id ORDER BY __source_ts_ms, __lsn)
)
SELECT tableName, id, __source_ts_ms, __lsn, CASE
    WHEN __op = 'c' AND was_there THEN 'create_of_existing'
    WHEN __op = 'u' AND NOT was_there THEN 'update_of_missing'
    WHEN __op = 'd' AND NOT was_there THEN 'delete_of_missing'
END AS fault
FROM steps
WHERE fault IS NOT NULL
