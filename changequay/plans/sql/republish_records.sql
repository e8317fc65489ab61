SELECT topic || '_replay' AS topic, count(*) AS n_records, count(*) FILTER (value IS NULL) AS n_tombstones,
       count(*) FILTER (octet_length(value) = 0) AS n_empty, count(DISTINCT value) AS n_distinct,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes
FROM change_log
GROUP BY ALL
