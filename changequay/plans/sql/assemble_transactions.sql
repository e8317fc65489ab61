WITH parts AS (
    SELECT *, min(arrival_ms) OVER (PARTITION BY topic, tx_id, __lsn) AS first_arrival_ms
    FROM changes
    WHERE tx_id IS NOT NULL AND __lsn IS NOT NULL
)
SELECT topic, tx_id, count(*) AS n_messages, count(DISTINCT __lsn) AS n_changes, min(__lsn) AS first_lsn,
       max(__lsn) AS last_lsn, string_agg(DISTINCT tableName, ',' ORDER BY tableName) AS table_names,
       count(DISTINCT kafka_partition) AS n_partitions, max(__source_ts_ms) AS commit_ms,
       max(first_arrival_ms) AS complete_ms
FROM parts
GROUP BY ALL
