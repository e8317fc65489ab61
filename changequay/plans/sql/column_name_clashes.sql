WITH spellings AS (
    SELECT tableName, column_name, count(*) AS n_changes,
           translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM sent_values
    GROUP BY ALL
)
SELECT tableName, column_name, 'reserved' AS clash, n_changes FROM spellings WHERE folded IN ('dt', 'tablename')
UNION ALL
SELECT tableName, column_name, 'case_twin', n_changes FROM spellings
QUALIFY count(*) OVER (PARTITION BY tableName, folded) > 1
