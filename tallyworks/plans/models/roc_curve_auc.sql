WITH counted AS (
    SELECT sample_id, outcome = 1 AS is_positive, row_number() OVER (ORDER BY x1, sample_id) AS step_no,
           count(*) FILTER (outcome = 1) OVER () AS positives, count(*) FILTER (outcome <> 1) OVER () AS negatives,
           count(*) FILTER (outcome = 1) OVER later AS later_positives,
           count(*) FILTER (outcome <> 1) OVER later AS later_negatives
    FROM samples
    WHERE isfinite(x1) AND outcome IS NOT NULL
    WINDOW later AS (ORDER BY x1, sample_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT sample_id, step_no, later_negatives / negatives AS fpr, later_positives / positives AS tpr,
       avg(tpr) FILTER (NOT is_positive) OVER () AS auc
FROM counted
WHERE positives > 0 AND negatives > 0
