WITH changed AS (
    SELECT * FROM versions
    WHERE tableName = 'shipments' AND dt < '2025-03-24'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY __source_ts_ms DESC, __lsn DESC) = 1
)
SELECT id, account_id, message ->> 'status' AS status, weight, message ->> 'depot' AS depot,
       message ->> 'postcode' AS postcode, __source_ts_ms AS changed_ms
FROM changed
WHERE NOT is_delete
UNION
SELECT id, account_id, status, weight, depot, postcode::VARCHAR, NULL
FROM shipment_extract ANTI JOIN changed USING (id)
