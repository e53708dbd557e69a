WITH
-- include used_ratings
, items AS (
    SELECT item_id, rating, count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share FROM used GROUP BY 1, 2
), weights AS (
    SELECT user_id, item_id, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS weight FROM used GROUP BY 1, 2
)
SELECT user_id, rating, sum(weight * share) AS p
FROM weights JOIN items USING (item_id)
GROUP BY ALL
