WITH loaded AS (
    SELECT table_name, column_name, file_path, CASE data_type
        WHEN 'long' THEN longs[column_name]::VARCHAR
        WHEN 'double'
            THEN (try_cast(regexp_extract(texts[column_name], '^[+-]?[\d.][\d.eE+-]*$') AS DOUBLE) + 0)::VARCHAR
        WHEN 'boolean' THEN nullif(regexp_extract(texts[column_name], '^(true|false)$'), '')
        ELSE texts[column_name]
    END AS value
    FROM declared_columns LEFT JOIN landed_rows ON table_name = tableName
)
SELECT table_name AS tableName, column_name, count(file_path) AS n_rows, count(value) AS n_filled,
       count(DISTINCT value) AS n_distinct
FROM loaded
GROUP BY ALL
