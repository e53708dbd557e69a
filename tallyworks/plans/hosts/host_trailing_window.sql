WITH recent AS (
    SELECT DISTINCT * EXCLUDE (stored_at, is_master)
    FROM host_metrics
    WHERE ctime > (SELECT max(ctime) - INTERVAL 300 SECOND FROM host_metrics)
)
SELECT *, min(ctime) OVER peers AS first_time, max(ctime) OVER peers AS last_time,
       max(cpu_user) FILTER (isfinite(cpu_user)) OVER peers AS peak_cpu_user
FROM recent
WINDOW peers AS (PARTITION BY cluster_name)
