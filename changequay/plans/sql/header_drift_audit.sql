WITH declared AS (
    SELECT table_name AS tableName, list(column_name ORDER BY column_name) AS expected
    FROM declared_columns GROUP BY ALL
), headers AS (
    SELECT tableName, header, names, expected, count(*) AS n_files, sum(n_lines)::BIGINT AS n_lines
    FROM landed_files JOIN declared USING (tableName)
    WHERE header IS NOT NULL
    GROUP BY ALL
)
SELECT tableName, header, n_files, n_lines,
       coalesce(array_to_string([n FOR n IN expected IF NOT list_contains(names, n)], ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct([n FOR n IN names IF NOT list_contains(expected, n)])), ','),
                '')
           AS extra_columns,
       names = expected AS is_match
FROM headers
