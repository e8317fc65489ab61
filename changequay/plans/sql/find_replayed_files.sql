SELECT file_path, min(file_path) OVER (PARTITION BY tableName, dt, content) AS original_path, tableName, dt, n_lines
FROM landed_files
WHERE tableName IS NOT NULL AND n_lines > 0
QUALIFY file_path <> original_path
