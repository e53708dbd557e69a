SELECT item_id, 1 + count(*) FILTER (rating >= 4) AS alpha, 1 + count(*) FILTER (rating < 4) AS beta,
       alpha / (alpha + beta) AS posterior_mean
FROM ratings
WHERE rating BETWEEN 1 AND 5
GROUP BY item_id
