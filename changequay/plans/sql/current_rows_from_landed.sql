SELECT id, longs['__source_ts_ms'] AS __source_ts_ms, longs['shipment_id'] AS shipment_id,
       longs['account_id'] AS account_id, longs['amount_cents'] AS amount_cents, texts['currency'] AS currency,
       texts['stage'] AS stage
FROM current_landed_rows
WHERE tableName = 'payments'
