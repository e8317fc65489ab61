-- Every archived line with its folder values, null for leftovers, and its fields.
WITH placed AS (
    SELECT *, CASE WHEN regexp_full_match(file_path, '[^/]+/tableName=[^/]*/dt=[^/]*/[^/]+\.csv')
                   THEN string_split(file_path, '/') END AS parts
    FROM landed_lines
)
SELECT file_path, line_no, line_text,
       split_part(file_path, '/', 1) AS job_id,
       parts[2][11:] AS tableName,
       try_cast(regexp_extract(parts[3], '^dt=(\d{4}-\d\d-\d\d)$', 1) AS DATE) AS dt,
       line_no > 1 AND line_text <> '' AS is_data,
       [nullif(if(f[1] = '"',
                  regexp_replace(regexp_replace(f, '^"((?:[^"\\]|\\.?)*)"?', '\1'), '\\(["\\])', '\1', 'g'), f), '')
        FOR f IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"\\]|\\.?)*)?[^,]*)', 1)] AS fields
FROM placed
