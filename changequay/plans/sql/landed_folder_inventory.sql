SELECT job_id, tableName, dt, count(*) AS n_files, count(*) FILTER (f.n_lines = 0) AS n_empty_files,
       sum(f.n_lines)::BIGINT AS n_lines, sum(file_bytes)::BIGINT AS n_bytes, max(file_bytes)::BIGINT AS max_file_bytes
FROM landed_files AS f
GROUP BY ALL
