-- Every record with its text, and the message as JSON if it is one object.
WITH decoded AS (
    -- DuckDB puts a question mark for an invalid byte, so real question marks are set aside meanwhile.
    SELECT *, coalesce(
        try(decode(value)),
        translate(decode(replace(value::VARCHAR, '?', '\xEF\xB7\x90')::BLOB, 'replace'),
                  '?' || chr(64976), chr(65533) || '?')
    ) AS text
    FROM change_log
)
SELECT *,
       epoch_us(kafka_ts) // 1000 AS arrival_ms,
       octet_length(value) AS n_bytes,
       CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN try_cast(text AS JSON) END AS message
FROM decoded
