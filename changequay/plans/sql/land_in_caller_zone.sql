SELECT tableName, timezone('America/New_York', timezone('UTC', epoch_ms(__source_ts_ms)))::DATE AS dt,
       count(*) AS n_rows, min(__source_ts_ms) AS first_ms, max(__source_ts_ms) AS last_ms
FROM registered_changes
GROUP BY 1, 2
