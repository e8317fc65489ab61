SELECT __op, __source_ts_ms, tableName, active, balance, message ->> 'email' AS email, message ->> 'fax' AS fax, id,
       message ->> 'locale' AS locale, message ->> 'name' AS name, parent_id, tier, dt
FROM changes
WHERE tableName = 'accounts'
