WITH
-- include arrived_tables
, required AS (
    SELECT DISTINCT dt, regexp_replace(parameter_str, '^<AC_DATE> ', '') AS set_id,
           unnest(list_append(coalesce(set_tables, []), NULL)) AS table_name
    FROM job_status
    WHERE job_type = 0 AND parameter_str IS NOT NULL
)
SELECT dt, set_id, count(table_name)::INT AS n_required, count(has_rows)::INT AS n_present,
       n_required > 0 AND n_required = n_present AS is_ready
FROM required LEFT JOIN arrived USING (dt, table_name)
GROUP BY dt, set_id
