SELECT DISTINCT (SELECT max(dt) + 1 FROM job_status) AS dt, job_id, job_type, cmd, parameter_str, 0 AS status
FROM (SELECT * FROM job_status QUALIFY dt = max(dt) OVER (PARTITION BY job_id))
