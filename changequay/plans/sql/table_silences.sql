WITH steps AS (
    SELECT topic, tableName, arrival_ms AS from_ms,
           lead(arrival_ms) OVER (PARTITION BY topic, tableName ORDER BY arrival_ms) AS next_ms,
           (SELECT max(arrival_ms) FROM records) AS end_ms
    FROM registered_changes
)
SELECT topic, tableName, from_ms, coalesce(next_ms, end_ms) AS to_ms, to_ms - from_ms AS silent_ms,
       next_ms IS NULL AS is_open
FROM steps
WHERE silent_ms > 6 * 3600000
