WITH used AS (
    SELECT * FROM samples
    WHERE isfinite(x0) AND isfinite(x1) AND isfinite(x2) AND isfinite(x3) AND isfinite(x4) AND isfinite(x5)
)
SELECT sample_id, feature,
       (v - min(v) OVER peers) / nullif(max(v) OVER peers - min(v) OVER peers, 0) AS unit_value,
       if(min(v) OVER peers < max(v) OVER peers, (v - avg(v) OVER peers) / var_pop(v) OVER peers, NULL)
           AS standard_value
FROM (UNPIVOT used ON x0, x1, x2, x3, x4, x5 INTO NAME feature VALUE v)
WINDOW peers AS (PARTITION BY feature)
