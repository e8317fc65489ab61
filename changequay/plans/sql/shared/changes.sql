SELECT *, epoch_ms(__source_ts_ms)::DATE AS dt, __op IS NOT DISTINCT FROM 'd' AS is_delete
FROM keyed_records
WHERE tableName IS NOT NULL AND __source_ts_ms IS NOT NULL
