WITH creates AS (SELECT * FROM changes WHERE __op = 'c' AND id IS NOT NULL)
SELECT DISTINCT s.id AS shipment_id, s.__source_ts_ms AS booked_ms, p.id AS payment_id, p.__source_ts_ms AS paid_ms,
       paid_ms - booked_ms AS wait_ms
FROM creates AS s JOIN creates AS p ON p.shipment_id = s.id
WHERE s.tableName = 'shipments' AND p.tableName = 'payments' AND wait_ms BETWEEN 0 AND 86400000
