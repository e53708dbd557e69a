entries AS (
    SELECT obj_id, generate_subscripts(column_list, 1)::INT AS col_no, unnest(column_list) AS c
    FROM warehouse_objects
    WHERE obj_kind = 'table'
), migrated AS (
    SELECT *,
           CASE WHEN starts_with(c.col_type, 'NUMBER(*') THEN 'NUMBER(16' || substr(c.col_type, 9)
                WHEN c.col_type = 'LONG' THEN 'TEXT'
                WHEN try_cast(regexp_extract(c.col_type, '^FLOAT\((\d+)\)$', 1) AS DOUBLE) > 53 THEN 'FLOAT(53)'
                ELSE regexp_replace(c.col_type, '^VARCHAR2\((\d+)[[:space:]]+CHAR\)$', 'VARCHAR2(\1)')
           END AS new_type,
           replace(c.col_rule, 'NOT NULL ENABLE', 'NOT NULL') AS new_rule
    FROM entries
)
