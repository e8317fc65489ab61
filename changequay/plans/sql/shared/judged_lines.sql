-- The data lines of declared tables, and whether each fits its schema by position.
SELECT l.*, len(fields) = len(types) AND list_bool_and([
    pair[1] IS NULL OR CASE pair[2]
        WHEN 'long' THEN try_cast(regexp_extract(pair[1], '^-?\d+$') AS BIGINT) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(pair[1], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        WHEN 'boolean' THEN pair[1] IN ('true', 'false')
        ELSE true
    END FOR pair IN list_zip(fields, types)
]) AS is_sound
FROM file_lines AS l
JOIN (SELECT table_name, list(data_type ORDER BY column_name) AS types FROM declared_columns GROUP BY ALL)
  ON table_name = tableName
WHERE is_data
