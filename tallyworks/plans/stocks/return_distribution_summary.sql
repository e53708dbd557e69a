WITH
-- include first_bars
, ranked AS (
    SELECT code, change_rate AS x,
           count(*) OVER (PARTITION BY code) AS n,
           count(*) OVER (PARTITION BY code ORDER BY change_rate) AS n_up_to,
           count(*) OVER (PARTITION BY code, change_rate) AS n_equal
    FROM bars
    WHERE isfinite(change_rate)
)
SELECT code, count(*) AS n_days, avg(x) AS mean, var_pop(x) AS variance,
       first(x ORDER BY n_equal DESC, x DESC) AS most_likely,
       min(x) FILTER (100 * n_up_to >= 5 * n) AS p05,
       min(x) FILTER (100 * n_up_to >= 50 * n) AS p50,
       min(x) FILTER (100 * n_up_to >= 95 * n) AS p95,
       avg((x > 0)::INT) AS p_gain, avg((x < 0)::INT) AS p_loss
FROM ranked
GROUP BY code
