WITH
-- include definitions
SELECT *, concat('baseline/', schema_name, '/', obj_kind, '/', obj_name, '.sql') AS artefact_path
FROM definitions
WHERE schema_name IN ('ods', 'mart', 'risk', 'ledger')
