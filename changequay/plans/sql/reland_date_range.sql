SELECT tableName, dt, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (arrival_ms < epoch_ms(TIMESTAMP '2025-03-15')) AS n_before
FROM registered_changes
WHERE arrival_ms < epoch_ms(TIMESTAMP '2025-03-15') OR dt BETWEEN '2025-03-13' AND '2025-03-14'
GROUP BY ALL
