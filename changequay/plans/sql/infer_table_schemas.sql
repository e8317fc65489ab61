SELECT tableName, column_name, row_number() OVER (PARTITION BY tableName ORDER BY column_name)::INT AS ordinal, CASE
    WHEN bool_and(json_type = 'null') THEN 'string'
    WHEN bool_and(json_type = 'null' OR json_type = 'integer' AND try_cast(json_text AS BIGINT) IS NOT NULL) THEN 'long'
    WHEN bool_and(json_type = 'null' OR regexp_full_match(json_text, '-?\d{1,38}')) THEN 'decimal'
    WHEN bool_and(json_type IN ('null', 'integer', 'fraction')) THEN 'double'
    WHEN bool_and(json_type IN ('null', 'boolean')) THEN 'boolean'
    WHEN bool_and(json_type IN ('null', 'object')) THEN 'struct'
    WHEN bool_and(json_type IN ('null', 'array')) THEN 'array'
    ELSE 'string'
END AS data_type
FROM sent_values
WHERE is_registered
GROUP BY tableName, column_name
