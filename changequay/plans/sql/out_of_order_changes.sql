SELECT tableName, id, __source_ts_ms, __lsn, first_arrival_ms AS arrival_ms,
       first_arrival_ms - min(first_arrival_ms) OVER (
           PARTITION BY tableName, id ORDER BY __source_ts_ms, __lsn ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
       ) AS behind_ms
FROM versions JOIN table_registry ON table_name = tableName
QUALIFY behind_ms > 0
