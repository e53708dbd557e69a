WITH
-- include first_bars
, volumes AS (
    SELECT tran_date >= DATE '2024-10-01' AS is_recent, floor(volume)::BIGINT AS v, count(*) AS n
    FROM bars
    WHERE isfinite(volume) AND abs(volume) < 1e18
    GROUP BY ALL
), results AS (
    SELECT combination, a.v + direction * b.v AS x, sum(a.n * b.n)::BIGINT AS n_pairs
    FROM volumes AS a, volumes AS b, (VALUES ('sum', 1), ('difference', -1)) AS combinations(combination, direction)
    WHERE a.is_recent AND NOT b.is_recent
    GROUP BY ALL
)
SELECT combination, x, n_pairs, n_pairs / sum(n_pairs) OVER whole AS p,
    sum(n_pairs) OVER (whole ORDER BY x) / sum(n_pairs) OVER whole AS cum_p
FROM results
WINDOW whole AS (PARTITION BY combination)
