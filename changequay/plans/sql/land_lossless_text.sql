SELECT dt, __op, __source_ts_ms, id, message ->> 'note' AS note FROM changes WHERE tableName = 'shipments'
