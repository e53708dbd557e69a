SELECT obj_id, schema_name, obj_name,
       if(max_value > 999999999999999999, 999999999999999999, max_value)::DECIMAL(28, 0) AS new_max,
       coalesce(max_value > 999999999999999999, false) AS was_capped
FROM warehouse_objects
WHERE obj_kind = 'sequence'
