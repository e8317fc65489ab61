WITH marked AS (
    SELECT *, is_delete OR lag((is_delete, tier, active, parent_id)) OVER in_order
                           IS DISTINCT FROM (is_delete, tier, active, parent_id) AS is_turn
    FROM versions
    WHERE tableName = 'accounts'
    WINDOW in_order AS (PARTITION BY id ORDER BY __source_ts_ms, __lsn)
), numbered AS (
    SELECT *, count(*) FILTER (is_turn) OVER (PARTITION BY id ORDER BY __source_ts_ms, __lsn) AS stretch FROM marked
), turns AS (
    SELECT *, count(*) OVER (PARTITION BY id, stretch) AS n_versions FROM numbered QUALIFY is_turn
)
SELECT id, __source_ts_ms AS valid_from_ms, __lsn AS from_lsn, tier, active, parent_id,
       lead(__source_ts_ms) OVER (PARTITION BY id ORDER BY stretch) AS valid_to_ms, valid_to_ms IS NULL AS is_current,
       n_versions
FROM turns
QUALIFY NOT is_delete
