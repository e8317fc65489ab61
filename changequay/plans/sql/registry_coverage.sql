SELECT coalesce(c.tableName, table_name) AS tableName,
       CASE WHEN c.tableName IS NULL THEN 'absent' WHEN table_name IS NULL THEN 'discarded' ELSE 'landed' END
           AS coverage,
       count(c.tableName) AS n_changes, count(DISTINCT topic) AS n_topics, coalesce(sum(n_bytes), 0)::BIGINT AS n_bytes,
       min(__source_ts_ms) AS first_ms, max(__source_ts_ms) AS last_ms
FROM changes AS c FULL JOIN table_registry ON table_name = c.tableName
GROUP BY 1, 2
