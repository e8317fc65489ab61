SELECT *, longs['id'] AS id FROM landed_rows
WHERE longs['id'] IS NOT NULL AND longs['__source_ts_ms'] IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tableName, longs['id'] ORDER BY longs['__source_ts_ms'] DESC, file_path DESC, line_no DESC
) = 1 AND texts['__op'] IS DISTINCT FROM 'd'
