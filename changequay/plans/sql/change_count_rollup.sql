SELECT tableName, dt, count(*) AS n_changes, count(*) FILTER (__op = 'c') AS n_creates,
       count(*) FILTER (__op = 'u') AS n_updates, count(*) FILTER (is_delete) AS n_deletes,
       count(*) FILTER (coalesce(__op, '') NOT IN ('c', 'u', 'd')) AS n_other,
       count(DISTINCT tableName || ':' || id) AS n_rows_touched
FROM registered_changes
GROUP BY ROLLUP (tableName, dt)
