WITH days AS (
    SELECT *, dense_rank() OVER (PARTITION BY tableName ORDER BY dt) AS day_no
    FROM (SELECT DISTINCT tableName, dt FROM registered_changes)
), seen AS (
    SELECT tableName, day_no, column_name,
           coalesce(string_agg(DISTINCT json_type, ',' ORDER BY json_type) FILTER (json_type <> 'null'), '') AS types
    FROM sent_values JOIN days USING (tableName, dt)
    WHERE is_payload
    GROUP BY ALL
), compared AS (
    SELECT tableName, day_no, column_name, earlier.types AS old_types, seen.types AS new_types
    FROM seen FULL JOIN (SELECT * REPLACE (day_no + 1 AS day_no) FROM seen) AS earlier
    USING (tableName, day_no, column_name)
)
SELECT tableName, dt, column_name, CASE
    WHEN old_types IS NULL THEN 'added'
    WHEN new_types IS NULL THEN 'dropped'
    WHEN old_types <> new_types AND '' NOT IN (old_types, new_types) THEN 'retyped'
END AS drift, old_types, new_types
FROM compared JOIN days USING (tableName, day_no)
WHERE day_no > 1 AND drift IS NOT NULL
