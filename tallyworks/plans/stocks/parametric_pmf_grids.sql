WITH
-- include first_bars
, fits AS (
    SELECT code, avg(amplitude) AS m, stddev_pop(amplitude) AS s, min(amplitude) AS low, max(amplitude) AS high
    FROM bars
    WHERE isfinite(amplitude) AND amplitude > 0
    GROUP BY code
    HAVING low < high
), points AS (
    SELECT code, 'uniform' AS family, i, low + (high - low) * i / 100 AS x, 1.0::DOUBLE AS weight
    FROM fits, range(101) AS grid(i)
    UNION ALL
    SELECT code, 'gaussian', i, m + s * (i - 100) / 25, exp(-pow((i - 100) / 25, 2) / 2)
    FROM fits, range(201) AS grid(i)
    UNION ALL
    SELECT code, 'exponential', i, high * i / 199, exp(-high * i / 199 / m) FROM fits, range(200) AS grid(i)
    UNION ALL
    SELECT code, 'poisson', i, i, pow(m, i) / gamma(i + 1) FROM fits, range(21) AS grid(i)
)
SELECT code, family, i::INT AS point_no, x, weight / sum(weight) OVER (PARTITION BY code, family) AS p FROM points
