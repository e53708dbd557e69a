SELECT * EXCLUDE (stored_at) FROM host_metrics QUALIFY row_number() OVER (PARTITION BY hostname ORDER BY ctime DESC) = 1
