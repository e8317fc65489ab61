SELECT coalesce(nullif(message ->> '__name', ''), 'unknown') AS source_name,
       coalesce(nullif(message ->> '__source_schema', ''), 'unknown') AS source_schema,
       tableName, dt, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM registered_changes
GROUP BY ALL
