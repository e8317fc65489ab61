WITH sides AS (
    SELECT id, 'landed' AS side, [
        regexp_extract(texts['active'], '^(true|false)$'), (try_cast(texts['balance'] AS DOUBLE) + 0)::VARCHAR,
        texts['email'], texts['name'], longs['parent_id']::VARCHAR, texts['tier']
    ] AS shown
    FROM current_landed_rows
    WHERE tableName = 'accounts'
    UNION ALL
    SELECT id, 'source', [active::VARCHAR, (balance + 0)::VARCHAR, email, name, parent_id::VARCHAR, tier]
    FROM account_extract
), cells AS (
    SELECT id, side, unnest(['active', 'balance', 'email', 'name', 'parent_id', 'tier']) AS column_name,
           coalesce(regexp_replace(unnest(shown), '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS cell
    FROM sides
), differences AS (SELECT id, column_name FROM cells GROUP BY ALL HAVING count(DISTINCT cell) = 2)
SELECT id, 'only_' || min(side) AS finding, NULL AS different_columns FROM sides GROUP BY id HAVING count(*) = 1
UNION ALL
SELECT id, 'differs', string_agg(column_name, ',' ORDER BY column_name) FROM differences GROUP BY id
