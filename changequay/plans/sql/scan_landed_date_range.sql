SELECT dt, texts['__op'] AS __op, texts['status'] AS status, count(*) AS n_rows, count(DISTINCT longs['id']) AS n_ids
FROM landed_rows
WHERE tableName = 'shipments' AND dt BETWEEN '2025-02-24' AND '2025-02-26'
GROUP BY ALL
