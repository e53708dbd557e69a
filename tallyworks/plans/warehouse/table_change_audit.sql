SELECT log_no, row_number() OVER (ORDER BY logged_at DESC, log_no) AS change_no,
       logged_at, schema_name, obj_name, user_name, action_name,
       concat('change/', schema_name, '/table/', obj_name, '.', logged_at::DATE, '.sql') AS artefact_path
FROM warehouse_log
ANTI JOIN (SELECT * FROM warehouse_objects WHERE parent_id IS NOT NULL) USING (schema_name, obj_name)
WHERE logged_at > TIMESTAMP '2024-12-01' AND class_name = 'pg_class' AND sub_type = 'TABLE'
  AND action_name IN ('CREATE', 'ALTER') AND obj_name IS NOT NULL
  AND schema_name IN ('public', 'ods', 'mart', 'risk', 'ledger')
