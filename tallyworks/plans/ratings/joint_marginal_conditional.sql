WITH
-- include used_ratings
, kept AS (SELECT occupation, rating FROM used JOIN viewers USING (user_id) WHERE occupation IS NOT NULL)
, occupations AS (SELECT occupation, count(*) / (SELECT count(*) FROM kept) AS p_occupation FROM kept GROUP BY 1)
, marks AS (SELECT rating, count(*) / (SELECT count(*) FROM kept) AS p_rating FROM kept GROUP BY 1)
, pairs AS (SELECT occupation, rating, count(*) / (SELECT count(*) FROM kept) AS p FROM kept GROUP BY 1, 2)
SELECT occupation, rating, coalesce(p, 0) AS p_joint, p_occupation, p_rating,
       p_occupation * p_rating AS p_independent,
       p_joint / p_occupation AS p_rating_given_occupation,
       p_joint / p_rating AS p_occupation_given_rating
FROM occupations CROSS JOIN marks LEFT JOIN pairs USING (occupation, rating)
