WITH
-- include arrived_tables
, numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM job_status
), held AS (
    SELECT row_id
    FROM (SELECT row_id, dt, unnest(parent_ids) AS job_id FROM numbered) JOIN job_status USING (dt, job_id)
    WHERE status <> 1
    UNION
    SELECT row_id
    FROM (SELECT row_id, dt, unnest(set_tables) AS table_name FROM numbered) ANTI JOIN arrived USING (dt, table_name)
    WHERE table_name IS NOT NULL
)
SELECT job_id, dt, job_type, status AS old_status,
       if(status = 0 AND job_type = 0 AND list_count(set_tables) > 0 AND row_id NOT IN (FROM held), 1, status)
           AS new_status
FROM numbered
