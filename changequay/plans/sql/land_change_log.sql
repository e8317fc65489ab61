SELECT tableName, dt, __op, __source_ts_ms, id FROM registered_changes
