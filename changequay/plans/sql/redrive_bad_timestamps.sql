WITH judged AS (
    SELECT *, (message -> '__source_ts_ms')::VARCHAR AS sent, CASE
        WHEN regexp_full_match(sent, '"\d{1,13}"') THEN 'text'
        WHEN regexp_matches(sent, '^-?\d+[.eE]') AND try_cast(sent AS DOUBLE) >= 0 AND try_cast(sent AS DOUBLE) < 1e13
            THEN 'fraction'
        WHEN regexp_full_match(sent, '\d{16}') THEN 'micros'
        WHEN regexp_full_match(sent, '\d{19}') THEN 'nanos'
        ELSE 'arrival'
    END AS repair, CASE repair
        WHEN 'text' THEN trim(sent, '"')::BIGINT
        WHEN 'fraction' THEN floor(sent::DOUBLE)::BIGINT
        WHEN 'arrival' THEN arrival_ms
        ELSE sent[:13]::BIGINT
    END AS ms
    FROM outcomes
    WHERE outcome = 'bad_timestamp'
)
SELECT topic, kafka_partition, kafka_offset, tableName, repair, ms AS __source_ts_ms, epoch_ms(ms)::DATE AS dt
FROM judged
