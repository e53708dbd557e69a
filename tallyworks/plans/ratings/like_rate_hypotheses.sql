WITH
-- include used_ratings
, evidence AS (
    SELECT item_id, like_rate, sum(ln(if(rating >= 4, like_rate, 1 - like_rate))) AS log_w
    FROM used, (SELECT unnest([0.1, 0.3, 0.5, 0.7, 0.9]::DOUBLE[]) AS like_rate)
    GROUP BY ALL
), scaled AS (
    SELECT *, exp(log_w - max(log_w) OVER (PARTITION BY item_id)) AS w FROM evidence
)
SELECT item_id, like_rate, w / sum(w) OVER (PARTITION BY item_id) AS p, w / (w + 1) AS p_against_best FROM scaled
