WITH devices AS (
    SELECT *, CASE WHEN json_type(message -> 'tags') = 'ARRAY' THEN message ->> '$.tags[*]' END AS tag_list
    FROM changes
    WHERE tableName = 'devices'
)
SELECT dt, __op, __source_ts_ms, id, message ->> 'battery' AS battery,
       try_cast(regexp_extract(message -> '$.spot.x', '^-?\d.*') AS DOUBLE) AS spot_x,
       try_cast(regexp_extract(message -> '$.spot.y', '^-?\d.*') AS DOUBLE) AS spot_y,
       len(tag_list)::INT AS n_tags,
       CASE WHEN tag_list IS NOT NULL THEN coalesce(array_to_string(tag_list, '|'), '') END AS tags
FROM devices
