loads AS (SELECT DISTINCT cluster_name, hostname, ctime, cpu_user FROM host_metrics WHERE isfinite(cpu_user))
