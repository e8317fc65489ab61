-- One row per top-level key of every change, with its last value.
SELECT c.topic, c.kafka_partition, c.kafka_offset, c.tableName, c.dt, c.__source_ts_ms, c.is_delete,
       c.tableName IN (SELECT table_name FROM table_registry) AS is_registered,
       e.key AS column_name,
       e.key NOT IN ('__table', '__source_ts_ms', '__op', '__name', '__lsn', '__txId', '__source_schema', '__ts_ms',
                     '__deleted') AS is_payload,
       e.value::VARCHAR AS json_text,
       CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END AS string_value,
       CASE
           WHEN e.type = 'VARCHAR' THEN 'string'
           WHEN e.type IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(e.type)
           WHEN regexp_full_match(e.value, '-?\d+') THEN 'integer'
           ELSE 'fraction'
       END AS json_type
FROM changes AS c, json_each(c.message) AS e
QUALIFY row_number() OVER (PARTITION BY c.topic, c.kafka_partition, c.kafka_offset, e.key ORDER BY e.id DESC) = 1
