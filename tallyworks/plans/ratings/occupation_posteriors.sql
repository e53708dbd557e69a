-- include used_ratings
, likelihoods AS (
    SELECT occupation, rating, count(*) / sum(count(*)) OVER (PARTITION BY occupation) AS likelihood
    FROM used JOIN viewers USING (user_id)
    WHERE occupation IS NOT NULL
    GROUP BY 1, 2
), scored AS (
    SELECT user_id, occupation, if(count(likelihood) = count(*), fsum(ln(likelihood)), NULL) AS log_likelihood
    FROM used
    CROSS JOIN (SELECT DISTINCT occupation FROM likelihoods)
    LEFT JOIN likelihoods USING (occupation, rating)
    GROUP BY ALL
), shifted AS (
    SELECT *, max(log_likelihood) OVER (PARTITION BY user_id) AS peak, exp(log_likelihood - peak) AS weight FROM scored
), posteriors AS (
    SELECT user_id, occupation, log_likelihood,
           coalesce(weight, 0) / sum(weight) OVER rivals AS posterior,
           peak + ln(sum(weight) OVER rivals / count(*) OVER rivals) AS log_evidence
    FROM shifted
    WINDOW rivals AS (PARTITION BY user_id)
)
