SELECT fields[1] AS __op, try_cast(fields[2] AS BIGINT) AS __source_ts_ms, try_cast(fields[3] AS BOOLEAN) AS active,
       try_cast(fields[4] AS DOUBLE) AS balance, fields[5] AS email, fields[6] AS fax,
       try_cast(fields[7] AS BIGINT) AS id, fields[8] AS name, try_cast(fields[9] AS BIGINT) AS parent_id,
       fields[10] AS tier, job_id, tableName, dt
FROM judged_lines
WHERE tableName = 'accounts' AND is_sound
