WITH kinds AS (
    SELECT *, value IS NULL OR (__op = 'd' AND tableName IS NOT NULL AND __source_ts_ms IS NOT NULL) IS true AS removes
    FROM keyed_records
    WHERE kafka_key IS NOT NULL
)
SELECT topic, kafka_partition, kafka_offset, decode(kafka_key) AS key_text, CASE
    WHEN value IS NULL AND NOT lag(removes, 1, false) OVER in_order THEN 'missing_delete'
    WHEN value IS NOT NULL AND removes AND NOT lead(removes, 1, false) OVER in_order THEN 'missing_tombstone'
END AS fault
FROM kinds
WINDOW in_order AS (PARTITION BY topic, kafka_partition, kafka_key ORDER BY kafka_offset)
QUALIFY fault IS NOT NULL
