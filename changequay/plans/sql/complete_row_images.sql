WITH timeline AS (
    SELECT id, __source_ts_ms, __lsn, __op,
           CASE WHEN NOT is_delete THEN {'account_id': account_id, 'status': message ->> 'status'} END AS sent,
           CASE WHEN NOT is_delete AND (message ->> 'note') IS DISTINCT FROM '__unchanged__'
                THEN [message ->> 'note'] END AS sent_note
    FROM versions
    WHERE tableName = 'shipments'
    UNION
    SELECT id, NULL, NULL, NULL, {'account_id': account_id, 'status': status}, [note] FROM shipment_extract
)
SELECT id, __source_ts_ms, __lsn, __op,
       (last_value(sent IGNORE NULLS) OVER in_order).account_id AS account_id,
       (last_value(sent IGNORE NULLS) OVER in_order).status AS status,
       (last_value(sent_note IGNORE NULLS) OVER in_order)[1] AS note
FROM timeline
WINDOW in_order AS (PARTITION BY id ORDER BY __source_ts_ms NULLS FIRST, __lsn)
QUALIFY __lsn IS NOT NULL
