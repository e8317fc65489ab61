SELECT 'accounts' AS tableName, id, parent_id, NULL::BIGINT AS account_id FROM account_extract
UNION
SELECT 'shipments', id, NULL, account_id FROM shipment_extract
