SELECT CASE WHEN arrival_ms < epoch_ms(TIMESTAMP '2025-03-12') THEN 'job1'
            WHEN arrival_ms < epoch_ms(TIMESTAMP '2025-03-22') THEN 'job2'
            ELSE 'job3' END AS job_id,
       tableName, dt, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       min(__source_ts_ms) AS first_ms, max(__source_ts_ms) AS last_ms
FROM registered_changes
GROUP BY ALL
