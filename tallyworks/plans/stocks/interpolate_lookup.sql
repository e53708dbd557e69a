WITH
-- include first_bars
, traded AS (
    SELECT code, tran_date, (tran_date - DATE '1970-01-01')::DOUBLE AS day_no,
           sum(volume) OVER (PARTITION BY code ORDER BY tran_date) AS so_far
    FROM bars
    WHERE isfinite(volume) AND volume > 0
), knots AS (
    SELECT code, 'forward' AS direction, day_no AS x, so_far AS y FROM traded
    UNION ALL
    SELECT code, 'reverse', so_far, day_no FROM traded
), totals AS (
    SELECT code, max(so_far) AS total FROM traded GROUP BY code
), probes AS (
    SELECT code, 'forward' AS direction, probe, probe::DOUBLE AS spot
    FROM totals, (SELECT DISTINCT date_trunc('month', tran_date)::DATE - DATE '1970-01-01' AS probe FROM traded)
    UNION ALL
    SELECT code, 'reverse', probe, total * probe / 100 FROM totals, range(0, 101, 25) AS quarters(probe)
), neighbours AS (
    SELECT code, direction, probe, spot,
           max([x, y]) FILTER (x <= spot) AS low, min([x, y]) FILTER (x > spot) AS high
    FROM probes JOIN knots USING (code, direction)
    GROUP BY ALL
)
SELECT code, direction, probe::INT AS probe,
       coalesce(low[2] + (high[2] - low[2]) * (spot - low[1]) / (high[1] - low[1]), low[2], high[2]) AS answer
FROM neighbours
