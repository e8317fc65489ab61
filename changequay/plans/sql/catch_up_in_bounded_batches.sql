SELECT dt, __op, __source_ts_ms, id, balance,
       nullif(regexp_replace(message ->> 'fax', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS fax,
       nullif(regexp_replace(message ->> 'locale', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS locale,
       nullif(regexp_replace(message ->> 'name', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS name,
       nullif(regexp_replace(tier, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS tier
FROM registered_changes
WHERE tableName = 'accounts'
