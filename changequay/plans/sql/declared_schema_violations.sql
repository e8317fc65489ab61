WITH required AS (
    SELECT c.*, d.column_name
    FROM changes AS c JOIN declared_columns AS d ON d.table_name = c.tableName
    WHERE d.is_required AND NOT c.is_delete
), violations AS (
    SELECT tableName, column_name, 'missing' AS violation, __source_ts_ms
    FROM required ANTI JOIN (SELECT * FROM declared_values WHERE json_type <> 'null')
    USING (topic, kafka_partition, kafka_offset, column_name)
    UNION ALL
    SELECT tableName, column_name, if(is_declared, 'wrong_type', 'undeclared'), __source_ts_ms
    FROM declared_values
    WHERE if(is_declared, json_type <> 'null' AND NOT fits, is_payload)
)
SELECT tableName, column_name, violation, count(*) AS n_changes,
       min(__source_ts_ms) AS first_ms, max(__source_ts_ms) AS last_ms
FROM violations
GROUP BY ALL
