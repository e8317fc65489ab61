SELECT *, CASE
    WHEN value IS NULL THEN 'tombstone'
    WHEN message IS NULL THEN 'malformed'
    WHEN tableName IS NULL THEN 'untagged'
    WHEN tableName NOT IN (SELECT table_name FROM table_registry) THEN 'unregistered'
    WHEN __source_ts_ms IS NULL THEN 'bad_timestamp'
    ELSE 'landable'
END AS outcome
FROM keyed_records
