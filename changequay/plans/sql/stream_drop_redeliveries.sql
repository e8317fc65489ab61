SELECT topic, tableName, __source_ts_ms, __lsn, id
FROM registered_changes
QUALIFY __lsn IS NULL OR row_number() OVER (PARTITION BY topic, tableName, __source_ts_ms, __lsn, id) = 1
