WITH
-- include occupation_posteriors
, ranked AS (
    SELECT user_id, occupation, w, row_number() OVER best AS choice_no,
           sum(w) OVER best AS so_far, sum(w) OVER (PARTITION BY user_id) AS total
    FROM (SELECT *, (posterior * 1e12)::BIGINT AS w FROM posteriors WHERE posterior > 0)
    WINDOW best AS (PARTITION BY user_id ORDER BY w DESC, occupation DESC)
)
SELECT user_id, choice_no::INT AS choice_no, occupation, w / total AS posterior,
       coalesce(posterior / nullif(1 - posterior, 0), 'inf'::DOUBLE) AS odds
FROM ranked
WHERE 2 * (so_far - w) < total
