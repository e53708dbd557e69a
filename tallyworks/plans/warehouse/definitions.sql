definitions AS (
    SELECT schema_name, obj_kind, obj_name, obj_id,
           if(obj_kind = 'function', body, array_to_string(
               [concat_ws(' ', c.col_name, c.col_type, 'DEFAULT ' || c.col_default, c.col_rule)
                FOR c IN column_list IF c IS NOT NULL], ',' || chr(10))) AS definition_text
    FROM warehouse_objects
    WHERE obj_kind IN ('table', 'function') AND definition_text <> ''
    QUALIFY row_number() OVER (PARTITION BY schema_name, obj_kind, obj_name ORDER BY obj_id) = 1
)
