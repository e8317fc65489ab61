SELECT topic, kafka_partition, lag(kafka_offset) OVER in_order + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       kafka_offset - first_missing AS n_missing, epoch_us(lag(kafka_ts) OVER in_order) // 1000 AS before_ms,
       epoch_us(kafka_ts) // 1000 AS after_ms
FROM change_log
WINDOW in_order AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
QUALIFY n_missing > 0
