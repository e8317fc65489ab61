WITH filled AS (
    SELECT topic, kafka_partition, kafka_offset, count(*) FILTER (is_payload AND json_type <> 'null')::INT AS n_filled
    FROM sent_values
    WHERE is_registered
    GROUP BY ALL
)
SELECT tableName, id, __op, __source_ts_ms, __lsn, n_filled
FROM last_versions JOIN filled USING (topic, kafka_partition, kafka_offset)
WHERE NOT is_delete
