SELECT 'cdc_bootstrap' AS topic, 17 AS n_keys, 'shipments' AS __table, 'c' AS __op, 1740960000000 AS __source_ts_ms,
       id, account_id, status, weight, depot, postcode,
       strftime(make_timestamp(epoch_us(booked_at)), '%Y-%m-%dT%H:%M:%SZ') AS booked_at, note
FROM shipment_extract
