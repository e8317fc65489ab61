WITH by_key AS (
    SELECT topic, kafka_partition, kafka_key, count(*) AS n, coalesce(sum(octet_length(value)), 0) AS size
    FROM change_log
    GROUP BY ALL
)
SELECT topic, kafka_partition, sum(n)::BIGINT AS n_records, sum(size)::BIGINT AS n_bytes, count(kafka_key) AS n_keys,
       sum(n) / avg(sum(n)) OVER (PARTITION BY topic) AS load_ratio,
       decode(first(kafka_key ORDER BY n DESC, kafka_key) FILTER (kafka_key IS NOT NULL)) AS top_key,
       coalesce(max(n) FILTER (kafka_key IS NOT NULL), 0) AS top_key_records
FROM by_key
GROUP BY topic, kafka_partition
