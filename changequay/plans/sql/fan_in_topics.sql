SELECT __op, __source_ts_ms, account_id, amount_cents,
       try_cast(regexp_extract(message -> 'bank_ref', '^-?\d+$') AS DECIMAL(38, 0)) AS bank_ref,
       nullif(regexp_replace(message ->> 'currency', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS currency,
       id, shipment_id,
       nullif(regexp_replace(message ->> 'stage', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS stage,
       tableName, dt
FROM registered_changes
WHERE tableName = 'payments'
