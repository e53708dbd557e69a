WITH jobs AS (
    SELECT dt, job_id, list_distinct(flatten(list(coalesce(parent_ids, [])))) AS parents
    FROM job_status
    GROUP BY dt, job_id
    HAVING bool_or(status = 0)
), blocked AS (
    SELECT waits.dt, waits.job_id
    FROM (SELECT dt, job_id, unnest(parents) AS parent FROM jobs) AS waits
    JOIN job_status AS other ON other.dt = waits.dt AND other.job_id = waits.parent AND other.status <> 1
)
SELECT dt, job_id, len(parents)::INT AS n_parents FROM jobs ANTI JOIN blocked USING (dt, job_id)
