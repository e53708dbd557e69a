WITH paces AS (
    SELECT user_id, count(*) AS n_ratings, (count(*) - 1) * 86400 / (max(rated_at) - min(rated_at)) AS daily_rate
    FROM ratings WHERE rated_at > 0 GROUP BY user_id HAVING max(rated_at) > min(rated_at)
)
SELECT user_id, n_ratings, daily_rate, 1 - exp(-daily_rate * 7) AS p_return FROM paces
