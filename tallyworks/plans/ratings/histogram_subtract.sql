WITH
-- include used_ratings
, counts AS (
    SELECT item_id, rating,
           count(*) FILTER (rated_at < 1719792000) AS n_early,
           count(*) FILTER (rated_at >= 1719792000) AS n_late
    FROM used
    WHERE rated_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_late - n_early AS difference, bool_and(n_late >= n_early) OVER (PARTITION BY item_id) AS early_is_subset
FROM counts
