WITH
-- include used_ratings
, counts AS (SELECT item_id, rating, count(*) AS n_ratings FROM used GROUP BY ALL)
SELECT *,
       n_ratings / sum(n_ratings) OVER item AS p,
       (sum(n_ratings) OVER so_far - n_ratings) / sum(n_ratings) OVER item AS cum_before,
       sum(n_ratings) OVER so_far / sum(n_ratings) OVER item AS cum_p,
       ln(n_ratings / max(n_ratings) OVER item) AS log_weight,
       coalesce(n_ratings / nullif(sum(n_ratings) OVER item - n_ratings, 0), 'inf'::DOUBLE) AS odds
FROM counts
WINDOW item AS (PARTITION BY item_id), so_far AS (PARTITION BY item_id ORDER BY rating)
