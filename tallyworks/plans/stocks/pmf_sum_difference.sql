WITH
-- include first_bars
, rounded AS (
    SELECT code, tran_date >= DATE '2024-10-01' AS is_recent, floor(change_rate) + 0.0 AS v
    FROM bars
    WHERE isfinite(change_rate)
), shares AS (
    SELECT code, is_recent, v, count(*) / sum(count(*)) OVER (PARTITION BY code, is_recent) AS share
    FROM rounded
    GROUP BY 1, 2, 3
), results AS (
    SELECT a.code, combination, a.v + direction * b.v AS x, sum(a.share * b.share) AS p
    FROM shares AS a
    JOIN shares AS b ON a.code = b.code AND a.is_recent AND NOT b.is_recent
    CROSS JOIN (VALUES ('sum', 1), ('difference', -1)) AS combinations(combination, direction)
    GROUP BY ALL
)
SELECT code, combination, x, 1 + x / 100 AS factor, p FROM results
