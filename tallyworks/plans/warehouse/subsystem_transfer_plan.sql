WITH ods_tables AS (SELECT * FROM warehouse_objects WHERE schema_name = 'ods' AND obj_kind = 'table')
, loaders AS (SELECT obj_name FROM warehouse_objects WHERE schema_name = 'ods' AND obj_kind = 'function')
, table_names AS (SELECT obj_name FROM ods_tables)
, bases AS (
    SELECT *, left(obj_name, -2) AS stem FROM ods_tables WHERE ends_with(obj_name, '_f') AND contains(stem, '_')
), probed AS (
    SELECT *, [if(stem || '_i' IN (FROM table_names), stem || '_i', NULL),
               if(stem || '_f_ext' IN (FROM table_names), stem || '_f_ext', NULL),
               if(stem || '_i_ext' IN (FROM table_names), stem || '_i_ext', NULL)] AS found
    FROM bases
)
SELECT obj_id, obj_name, split_part(obj_name, '_', 1) AS subsystem,
       [companion FOR companion IN found IF companion IS NOT NULL] AS companions,
       'fn_' || obj_name IN (FROM loaders) AS has_loader,
       CASE WHEN num_rows = 0 THEN 'skip' WHEN stem || '_i2_ext' IN (FROM table_names) THEN 'filtered' ELSE 'full' END
           AS copy_mode
FROM probed
