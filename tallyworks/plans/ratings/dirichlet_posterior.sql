WITH
-- include used_ratings
, alphas AS (
    SELECT user_id, mark::INT AS rating, 1 + count(*) FILTER (used.rating = mark) AS alpha,
           4 + count(*) FILTER (used.rating <> mark) AS beta
    FROM used, range(1, 6) AS marks(mark)
    GROUP BY user_id, mark
)
SELECT *, alpha / (alpha + beta) AS predictive FROM alphas
