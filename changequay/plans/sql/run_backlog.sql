WITH runs AS (SELECT DISTINCT topic, started_at, job_id FROM job_runs WHERE outcome = 'ok'),
backlogs AS (
    SELECT l.topic, r.started_at, r.job_id, count(*) AS n_records,
           coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes,
           max(epoch_us(r.started_at) // 1000 - epoch_us(kafka_ts) // 1000) AS max_wait_ms
    FROM change_log AS l ASOF LEFT JOIN runs AS r ON l.topic = r.topic AND l.kafka_ts < r.started_at
    GROUP BY ALL
)
SELECT * REPLACE (make_timestamp(epoch_us(started_at)) AS started_at) FROM (
    SELECT * FROM backlogs
    UNION ALL
    SELECT *, 0, 0, NULL FROM runs ANTI JOIN backlogs USING (topic, started_at)
)
