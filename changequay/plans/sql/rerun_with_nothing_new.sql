WITH counts AS (
    SELECT table_name, count(tableName) AS n
    FROM table_registry LEFT JOIN changes ON table_name = tableName
    GROUP BY ALL
)
SELECT 1 AS run_no, table_name AS tableName, n AS n_rows, n AS n_added FROM counts
UNION ALL
SELECT 2, table_name, n, 0 FROM counts
