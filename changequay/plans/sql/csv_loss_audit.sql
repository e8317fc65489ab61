WITH judged AS (
    SELECT tableName, column_name, string_value = '' AS is_empty,
           regexp_matches(string_value, '^[\x00- ]|[\x00- ]$') AS is_padded,
           regexp_matches(string_value, '[\r\n]') AS is_multiline, json_type IN ('object', 'array') AS is_nested
    FROM sent_values
    WHERE is_registered AND is_payload
)
SELECT tableName, column_name, count(*) FILTER (is_empty) AS n_empty, count(*) FILTER (is_padded) AS n_padded,
       count(*) FILTER (is_multiline) AS n_multiline, count(*) FILTER (is_nested) AS n_nested, count(*) AS n_at_risk
FROM judged
WHERE is_empty OR is_padded OR is_multiline OR is_nested
GROUP BY ALL
