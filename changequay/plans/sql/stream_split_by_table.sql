SELECT 'table_' || table_name AS target_topic, topic, kafka_partition, kafka_offset, n_bytes
FROM keyed_records
JOIN table_registry ON table_name = if(value IS NULL, regexp_extract(decode(kafka_key), '(?s)^(.*):', 1), tableName)
