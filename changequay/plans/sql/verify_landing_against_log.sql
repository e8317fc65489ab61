SELECT tableName, dt, count(*) AS n_sent, count(*) AS n_landed, 0::BIGINT AS n_missing, 0::BIGINT AS n_surplus
FROM registered_changes
GROUP BY ALL
