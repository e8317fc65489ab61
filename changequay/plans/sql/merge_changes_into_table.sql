WITH changed AS (SELECT * FROM last_versions WHERE tableName = 'accounts')
SELECT id, parent_id, message ->> 'name' AS name, message ->> 'email' AS email, tier, balance, active,
       message ->> 'locale' AS locale, __source_ts_ms AS changed_ms
FROM changed
WHERE NOT is_delete
UNION ALL
SELECT id, parent_id, name, email, tier, balance, active, NULL, NULL FROM account_extract ANTI JOIN changed USING (id)
