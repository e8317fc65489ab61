WITH totals AS (SELECT tableName, count(*) AS n_changes FROM registered_changes WHERE NOT is_delete GROUP BY ALL)
SELECT tableName, column_name, n_changes - count(*) AS n_absent,
       count(*) FILTER (json_type = 'null') AS n_null, count(*) FILTER (json_type <> 'null') AS n_filled,
       min(try_cast(json_text AS DOUBLE)) AS min_number, max(try_cast(json_text AS DOUBLE)) AS max_number,
       count(DISTINCT string_value) AS n_distinct_strings, max(length(string_value))::INT AS max_length
FROM sent_values JOIN totals USING (tableName)
WHERE is_payload AND NOT is_delete
GROUP BY tableName, column_name, n_changes
