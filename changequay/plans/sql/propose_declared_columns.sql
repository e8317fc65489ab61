WITH judged AS (
    SELECT *, CASE
        WHEN json_type = 'integer' AND try_cast(json_text AS BIGINT) IS NOT NULL THEN 'long'
        WHEN json_type = 'fraction' THEN 'double'
        WHEN json_type = 'boolean' THEN 'boolean'
        WHEN json_type <> 'null' THEN 'string'
    END AS own_type
    FROM sent_values
    WHERE is_registered AND (is_payload OR column_name IN ('__op', '__source_ts_ms'))
), seen AS (
    SELECT tableName AS table_name, column_name,
           string_agg(DISTINCT own_type, ',' ORDER BY own_type) AS own_types,
           count(own_type) FILTER (NOT is_delete) AS n_filled
    FROM judged
    GROUP BY ALL
), compared AS (
    SELECT table_name, column_name, d.is_required AS was_required,
           if(d.data_type NOT IN ('long', 'double', 'boolean'), 'string', d.data_type) AS declared_type,
           list_sort(list_distinct(list_append(string_split(own_types, ','), declared_type))) AS types,
           coalesce(max(n_filled) OVER (PARTITION BY table_name), 0) AS n_rows,
           coalesce(n_filled, 0) = n_rows AS is_always_filled
    FROM seen FULL JOIN declared_columns AS d USING (table_name, column_name)
)
SELECT table_name, column_name,
       CASE WHEN len(types) = 1 THEN types[1]
            WHEN types = ['double', 'long'] THEN 'double'
            ELSE 'string' END AS data_type,
       is_always_filled AND coalesce(was_required, n_rows > 0) AS is_required,
       CASE WHEN declared_type IS NULL THEN 'add'
            WHEN data_type <> declared_type THEN 'widen'
            WHEN is_required <> was_required THEN 'relax'
            ELSE 'keep' END AS action
FROM compared
