SELECT if(job_id < 'job_20250225', 1, 2) AS run_no, tableName, dt, texts['__op'] AS __op, count(*) AS n_rows,
       count(DISTINCT file_path) AS n_files
FROM landed_rows
GROUP BY ALL
