SELECT topic, kafka_partition, kafka_offset, decode(kafka_key) AS key_text, octet_length(value) AS n_bytes
FROM change_log
QUALIFY value IS NOT NULL
    AND (kafka_key IS NULL OR kafka_offset = max(kafka_offset) OVER (PARTITION BY topic, kafka_partition, kafka_key))
