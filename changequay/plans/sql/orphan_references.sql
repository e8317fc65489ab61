WITH links AS (
    SELECT tableName, id, 'account_id' AS column_name, account_id AS target_id, 'accounts' AS target
    FROM final_rows WHERE NOT is_delete AND tableName IN ('shipments', 'payments')
    UNION ALL
    SELECT tableName, id, 'shipment_id', shipment_id, 'shipments'
    FROM final_rows WHERE NOT is_delete AND tableName = 'payments'
)
SELECT l.tableName, l.id, column_name, target_id, if(t.is_delete, 'deleted', 'unknown') AS reason
FROM links AS l LEFT JOIN final_rows AS t ON t.tableName = l.target AND t.id = l.target_id
WHERE target_id IS NOT NULL AND t.is_delete IS NOT false
