WITH headers AS (
    SELECT topic, tableName, string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS header
    FROM sent_values
    WHERE (is_payload OR column_name IN ('__op', '__source_ts_ms')) AND column_name NOT IN ('tableName', 'dt')
    GROUP BY ALL
)
SELECT 'job_' || topic AS job_id, tableName, dt, count(*) AS n_rows, header
FROM registered_changes JOIN headers USING (topic, tableName)
GROUP BY ALL
