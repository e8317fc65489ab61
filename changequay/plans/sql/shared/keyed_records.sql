-- Every record with the keys that the jobs read. The JSON text of a value shows its type.
SELECT *,
       message ->> '__table' AS tableName,
       message ->> '__op' AS __op,
       try_cast(regexp_extract(message -> '__source_ts_ms', '^-?\d{1,13}$') AS BIGINT) AS __source_ts_ms,
       try_cast(regexp_extract(message -> '__ts_ms', '^-?\d{1,13}$') AS BIGINT) AS capture_ms,
       try_cast(regexp_extract(message -> '__lsn', '^-?\d+$') AS BIGINT) AS __lsn,
       try_cast(regexp_extract(message -> '__txId', '^-?\d+$') AS BIGINT) AS tx_id,
       try_cast(regexp_extract(message -> 'id', '^-?\d+$') AS BIGINT) AS id,
       try_cast(regexp_extract(message -> 'parent_id', '^-?\d+$') AS BIGINT) AS parent_id,
       try_cast(regexp_extract(message -> 'account_id', '^-?\d+$') AS BIGINT) AS account_id,
       try_cast(regexp_extract(message -> 'shipment_id', '^-?\d+$') AS BIGINT) AS shipment_id,
       try_cast(regexp_extract(message -> 'amount_cents', '^-?\d+$') AS BIGINT) AS amount_cents,
       try_cast(regexp_extract(message -> 'balance', '^-?\d.*') AS DOUBLE) AS balance,
       try_cast(regexp_extract(message -> 'weight', '^-?\d.*') AS DOUBLE) AS weight,
       try_cast(regexp_extract(message -> 'active', '^(true|false)$') AS BOOLEAN) AS active,
       message ->> 'tier' AS tier
FROM records
