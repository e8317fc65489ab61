SELECT dt, texts['__op'] AS __op, longs['__source_ts_ms'] AS __source_ts_ms, longs['account_id'] AS account_id,
       longs['amount_cents'] AS amount_cents, texts['bank_ref'] AS bank_ref, texts['channel'] AS channel,
       texts['currency'] AS currency, longs['id'] AS id, longs['shipment_id'] AS shipment_id, texts['stage'] AS stage
FROM landed_rows
WHERE tableName = 'payments'
