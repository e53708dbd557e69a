WITH
-- include first_bars
, counts AS (
    SELECT code, floor(change_rate) + 0.0 AS change_floor, count(*) AS n
    FROM bars
    WHERE isfinite(change_rate) AND isfinite(amplitude) AND amplitude >= 2
    GROUP BY ALL
)
SELECT code, change_floor, n / sum(n) OVER stock AS p,
       sum(n) OVER (PARTITION BY code ORDER BY change_floor) / sum(n) OVER stock AS cum_p
FROM counts
WINDOW stock AS (PARTITION BY code)
