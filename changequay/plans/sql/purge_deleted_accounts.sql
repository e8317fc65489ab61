SELECT file_path, count(*) AS n_removed, n_lines - count(*) AS n_kept
FROM landed_rows AS r JOIN landed_files USING (file_path)
WHERE longs[if(r.tableName = 'accounts', 'id', 'account_id')]
    IN (SELECT id FROM last_versions WHERE tableName = 'accounts' AND is_delete)
GROUP BY file_path, n_lines
