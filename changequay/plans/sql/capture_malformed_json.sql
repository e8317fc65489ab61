SELECT tableName AS __table, __op, id, CASE WHEN message IS NULL THEN text END AS _corrupt_record
FROM keyed_records
WHERE regexp_matches(text, '[^ \t\r\n]')
