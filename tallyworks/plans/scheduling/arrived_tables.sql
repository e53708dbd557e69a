arrived AS (
    SELECT DISTINCT obj_name AS table_name, unnest(data_dates) AS dt, true AS has_rows
    FROM warehouse_objects
    WHERE schema_name = 'ods' AND obj_kind = 'table'
)
