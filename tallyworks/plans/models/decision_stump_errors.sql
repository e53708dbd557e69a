WITH used AS (
    SELECT * FROM samples
    WHERE isfinite(x0) AND isfinite(x1) AND isfinite(x2) AND isfinite(x3) AND isfinite(x4) AND isfinite(x5)
      AND outcome IN (-1, 1)
), listed AS (
    UNPIVOT used ON x0, x1, x2, x3, x4, x5 INTO NAME feature VALUE v
), cuts AS (
    SELECT feature, j::INT AS step_no, min(v) + j * ((max(v) - min(v)) / 10) AS threshold
    FROM listed, range(-1, 11) AS steps(j)
    GROUP BY feature, j
)
SELECT feature, step_no, side, threshold, avg((((v > threshold) = (side = 'lt')) <> (outcome = 1))::INT) AS error
FROM cuts JOIN listed USING (feature), (VALUES ('lt'), ('gt')) AS sides(side)
GROUP BY ALL
