WITH
-- include cpu_samples
, steps AS (
    SELECT DISTINCT hostname, cpu_user, pow(cume_dist() OVER (PARTITION BY hostname ORDER BY cpu_user), 12) AS cum_p
    FROM loads
)
SELECT *, cum_p - lag(cum_p, 1, 0) OVER (PARTITION BY hostname ORDER BY cpu_user) AS p FROM steps
