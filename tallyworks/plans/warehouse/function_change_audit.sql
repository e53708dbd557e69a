WITH found AS (
    SELECT log_no, logged_at, user_name,
           string_split(nullif(regexp_extract(
               statement_text, '(?is)^\s*(/\*\*.*\*\*/)?\s*CREATE\s+(OR\s+REPLACE\s+)?FUNCTION\s+([\w.]+)\s*\(', 3
           ), ''), '.') AS parts
    FROM warehouse_log
    WHERE logged_at >= TIMESTAMP '2024-12-01'
)
SELECT log_no, logged_at, user_name,
       if(len(parts) = 2, parts[1], 'public') AS schema_name,
       if(len(parts) = 2, parts[2], parts[1]) AS function_name,
       concat('change/', schema_name, '/function/', function_name, '.', logged_at::DATE, '.sql') AS artefact_path
FROM found
WHERE parts IS NOT NULL AND schema_name IN ('public', 'ods', 'mart', 'risk', 'ledger')
