SELECT CASE WHEN arrival_ms >= epoch_ms(TIMESTAMP '2025-03-17') THEN 'job2'
            WHEN table_name IS NULL THEN 'backfill'
            ELSE 'job1' END AS job_id,
       tableName, dt, count(*) AS n_rows
FROM changes LEFT JOIN table_registry ON table_name = tableName
WHERE table_name IS NOT NULL OR tableName = 'audit_trail'
GROUP BY ALL
