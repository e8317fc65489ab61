SELECT tableName, dt, count(*) AS n_changes, count(*) FILTER (epoch_ms(arrival_ms)::DATE > dt) AS n_late,
       greatest(max(epoch_ms(arrival_ms)::DATE - dt), 0)::INT AS max_days_late,
       list(arrival_ms ORDER BY arrival_ms)[(99 * count(*) + 99) // 100] AS p99_arrival_ms,
       max(arrival_ms) AS last_arrival_ms
FROM registered_changes
GROUP BY tableName, dt
