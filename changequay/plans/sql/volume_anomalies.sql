WITH hours AS (
    SELECT table_name, 1740960000000 + unnest(range(672)) * 3600000 AS hour_start_ms FROM table_registry
), counts AS (
    SELECT table_name, hour_start_ms, count(tableName) AS n_changes,
           (hour(epoch_ms(hour_start_ms)), isodow(epoch_ms(hour_start_ms)) > 5) AS peers
    FROM hours LEFT JOIN changes ON table_name = tableName AND __source_ts_ms // 3600000 * 3600000 = hour_start_ms
    GROUP BY table_name, hour_start_ms
), centred AS (SELECT *, median(n_changes) OVER (PARTITION BY table_name, peers) AS usual FROM counts)
SELECT table_name AS tableName, hour_start_ms, n_changes, usual,
       median(abs(n_changes - usual)) OVER (PARTITION BY table_name, peers) AS spread,
       CASE WHEN n_changes - usual > 5 * (spread + 1) THEN 'high'
            WHEN usual - n_changes > 5 * (spread + 1) THEN 'low' END
           AS anomaly
FROM centred
