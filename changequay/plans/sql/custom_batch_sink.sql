SELECT tableName AS __table, count(*) AS n_messages, sum(length(text))::BIGINT AS n_chars
FROM keyed_records
WHERE value IS NOT NULL
GROUP BY ALL
