SELECT topic, epoch_ms(arrival_ms)::DATE AS arrival_date, count(*) AS n_records,
       count(*) FILTER (outcome = 'tombstone') AS n_tombstones,
       count(*) FILTER (outcome = 'malformed') AS n_malformed,
       count(*) FILTER (outcome = 'untagged') AS n_untagged,
       count(*) FILTER (outcome = 'unregistered') AS n_unregistered,
       count(*) FILTER (outcome = 'bad_timestamp') AS n_bad_timestamp,
       count(*) FILTER (outcome = 'landable') AS n_landable
FROM outcomes
GROUP BY ALL
