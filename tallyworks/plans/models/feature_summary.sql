WITH listed AS (
    SELECT feature, v, if(isfinite(y), y, NULL) AS y
    FROM (UNPIVOT samples ON x0, x1, x2, x3, x4, x5 INTO NAME feature VALUE v)
    WHERE isfinite(v)
)
SELECT feature, count(v) AS n_values, min(v) AS min_value, max(v) AS max_value, max(v) - min(v) AS value_range,
       avg(v) AS mean, var_pop(v) AS variance,
       if(count(DISTINCT y) > 1 AND count(DISTINCT v) FILTER (y IS NOT NULL) > 1, corr(v, y), NULL) AS corr_y
FROM (SELECT 'x' || i AS feature FROM range(6) AS numbers(i)) LEFT JOIN listed USING (feature)
GROUP BY feature
