-- The data lines that match their header, as maps from its names to all fields and to the integer ones.
SELECT l.file_path, l.line_no, l.job_id, l.tableName, l.dt,
       map(f.names, l.fields) AS texts,
       map(f.names, [try_cast(regexp_extract(x, '^-?\d+$') AS BIGINT) FOR x IN l.fields]) AS longs
FROM file_lines AS l JOIN landed_files AS f USING (file_path)
WHERE l.is_data AND l.tableName IS NOT NULL AND len(l.fields) = len(f.names)
