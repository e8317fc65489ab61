SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY tableName, id ORDER BY __source_ts_ms DESC, __lsn DESC) = 1
