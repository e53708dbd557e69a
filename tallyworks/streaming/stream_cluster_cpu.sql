WITH latest AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, ctime) AS tick
    FROM host_metrics
    WHERE isfinite(cpu_user)
    QUALIFY row_number() OVER (PARTITION BY cluster_name, tick, hostname ORDER BY ctime DESC) = 1
)
SELECT cluster_name, tick,
       avg(cpu_user) FILTER (is_master) AS master_cpu, avg(cpu_user) FILTER (NOT is_master) AS segment_avg_cpu,
       coalesce(list(hostname ORDER BY hostname) FILTER (NOT is_master), []) AS segment_hosts,
       coalesce(list(cpu_user ORDER BY hostname) FILTER (NOT is_master), []) AS segment_cpus
FROM latest
GROUP BY cluster_name, tick
