SELECT tableName, column_name, json_type, count(*) AS n_changes,
       min(__source_ts_ms) AS first_ms, max(__source_ts_ms) AS last_ms
FROM sent_values
WHERE is_payload
GROUP BY ALL
