SELECT file_path, job_id, tableName, dt,
       any_value(line_text) FILTER (line_no = 1) AS header,
       any_value(fields) FILTER (line_no = 1) AS names,
       count(*) FILTER (is_data) AS n_lines,
       sum(strlen(line_text)) FILTER (is_data) AS data_bytes,
       sum(strlen(line_text) + 1) AS file_bytes,
       list(line_text ORDER BY line_no) AS content
FROM file_lines
GROUP BY ALL
