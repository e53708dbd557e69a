WITH samples AS (
    SELECT *, max(ctime) OVER (PARTITION BY hostname) AS last_time, max(ctime) OVER () AS now
    FROM (SELECT DISTINCT hostname, ctime, cluster_name, cpu_user FROM host_metrics)
), judged AS (
    SELECT *, last_time <= now - INTERVAL 300 SECOND AS is_silent,
        NOT is_silent AND ctime > last_time - INTERVAL 300 SECOND AS is_shown
    FROM samples
)
SELECT hostname, arg_max(cluster_name, ctime) AS cluster_name, last_time, is_silent,
    coalesce(list(ctime ORDER BY ctime) FILTER (is_shown), []) AS ctimes,
    coalesce(list(cpu_user ORDER BY ctime) FILTER (is_shown), []) AS cpu_users,
    max(cpu_user) FILTER (is_shown AND isfinite(cpu_user)) AS peak_cpu_user
FROM judged
GROUP BY hostname, last_time, is_silent
