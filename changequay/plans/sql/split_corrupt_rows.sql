SELECT job_id, tableName, dt, line_text AS _corrupt_record FROM judged_lines WHERE NOT is_sound
