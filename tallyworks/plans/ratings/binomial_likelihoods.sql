WITH
-- include used_ratings
, users AS (SELECT user_id, count(*) AS n, count(*) FILTER (rating >= 4) AS k FROM used GROUP BY ALL)
, overall AS (SELECT sum(k) / sum(n) AS q FROM users)
SELECT user_id, n AS n_ratings, k AS n_likes,
       lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) AS log_choose,
       n * ln(n) - k * ln(greatest(k, 1)) - (n - k) * ln(greatest(n - k, 1)) AS log_choose_entropy,
       log_choose + k * ln(if(k = 0, 1, q)) + (n - k) * ln(if(k = n, 1, 1 - q)) AS log_probability
FROM users, overall
