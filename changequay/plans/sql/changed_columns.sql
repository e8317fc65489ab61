WITH cells AS (
    SELECT id, __source_ts_ms, __lsn, is_delete,
           unnest(['active', 'balance', 'email', 'name', 'parent_id', 'tier']) AS column_name,
           unnest([active::VARCHAR, balance::VARCHAR::DECIMAL(38, 2)::VARCHAR, message ->> 'email', message ->> 'name',
                   parent_id::VARCHAR, tier]) AS new_value
    FROM versions
    WHERE tableName = 'accounts'
)
SELECT id, __source_ts_ms, __lsn, column_name, lag(new_value) OVER in_order AS old_value, new_value
FROM cells
WINDOW in_order AS (PARTITION BY id, column_name ORDER BY __source_ts_ms, __lsn)
QUALIFY NOT is_delete AND NOT lag(is_delete) OVER in_order AND old_value IS DISTINCT FROM new_value
