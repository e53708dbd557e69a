WITH placed AS (
    SELECT DISTINCT hostname, ctime, if(isfinite(cpu_user), cpu_user, NULL) AS cpu,
           date_trunc('minute', ctime) - to_minutes(back) AS window_start
    FROM host_metrics, range(5) AS offsets(back)
)
SELECT hostname, window_start, window_start + INTERVAL 300 SECOND AS window_end,
       count(*) AS n_samples, avg(cpu) AS avg_cpu_user, max(cpu) AS max_cpu_user
FROM placed
GROUP BY hostname, window_start
