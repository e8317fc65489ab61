-- Every known row once all changes are applied, deleted ones included.
SELECT tableName, id, is_delete, parent_id, account_id, shipment_id FROM last_versions
UNION ALL
SELECT tableName, id, false, parent_id, account_id, NULL
FROM exported_rows ANTI JOIN last_versions USING (tableName, id)
