WITH
-- include first_bars
, cells AS (
    SELECT code, floor(change_rate) + 0.0 AS change_floor, floor(amplitude) + 0.0 AS amplitude_floor, count(*) AS n
    FROM bars
    WHERE isfinite(change_rate) AND isfinite(amplitude)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best AS cell_no, sum(n) OVER best AS so_far, sum(n) OVER (PARTITION BY code) AS total
    FROM cells
    WINDOW best AS (PARTITION BY code ORDER BY n DESC, change_floor DESC, amplitude_floor DESC)
)
SELECT code, cell_no::INT AS cell_no, change_floor, amplitude_floor, n / total AS p, so_far / total AS cum_p
FROM ranked
WHERE 10 * (so_far - n) < 9 * total
