-- The values sent for declared tables, and whether each is declared and fits.
SELECT v.*, d.column_name IS NOT NULL AS is_declared, CASE d.data_type
    WHEN 'long' THEN json_type = 'integer' AND try_cast(json_text AS BIGINT) IS NOT NULL
    WHEN 'double' THEN json_type IN ('integer', 'fraction')
    WHEN 'boolean' THEN json_type = 'boolean'
    ELSE true
END AS fits
FROM sent_values AS v
LEFT JOIN declared_columns AS d ON d.table_name = v.tableName AND d.column_name = v.column_name
WHERE v.tableName IN (SELECT table_name FROM declared_columns)
