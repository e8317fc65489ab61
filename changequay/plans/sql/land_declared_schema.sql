WITH rescued AS (
    SELECT topic, kafka_partition, kafka_offset, string_agg(column_name, ',' ORDER BY column_name) AS rescued_keys
    FROM declared_values
    WHERE is_payload AND json_type <> 'null' AND NOT (is_declared AND fits)
    GROUP BY ALL
)
SELECT tableName, dt, __op, __source_ts_ms, id, rescued_keys
FROM registered_changes LEFT JOIN rescued USING (topic, kafka_partition, kafka_offset)
WHERE tableName IN (SELECT table_name FROM declared_columns)
