SELECT *, min(arrival_ms) OVER (PARTITION BY tableName, id, __source_ts_ms, __lsn) AS first_arrival_ms
FROM changes
WHERE id IS NOT NULL AND __lsn IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tableName, id, __source_ts_ms, __lsn ORDER BY topic, kafka_partition, kafka_offset
) = 1
