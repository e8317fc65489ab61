WITH RECURSIVE accounts AS (SELECT * FROM final_rows WHERE tableName = 'accounts'),
below AS (
    SELECT id, id AS deleted_id, 0 AS depth FROM accounts WHERE is_delete
    UNION ALL
    SELECT child.id, deleted_id, depth + 1
    FROM accounts AS child JOIN below ON child.parent_id = below.id
    WHERE NOT child.is_delete
)
SELECT * FROM below WHERE depth > 0
