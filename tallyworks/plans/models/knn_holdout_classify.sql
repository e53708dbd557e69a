WITH scaled AS (
    SELECT sample_id, category, row_number() OVER (ORDER BY sample_id) <= count(*) OVER () // 10 AS is_tested,
           coalesce((x1 - min(x1) OVER ()) / nullif(max(x1) OVER () - min(x1) OVER (), 0), 0) AS a,
           coalesce((x2 - min(x2) OVER ()) / nullif(max(x2) OVER () - min(x2) OVER (), 0), 0) AS b,
           coalesce((x4 - min(x4) OVER ()) / nullif(max(x4) OVER () - min(x4) OVER (), 0), 0) AS c
    FROM samples
    WHERE isfinite(x1) AND isfinite(x2) AND isfinite(x4) AND category IS NOT NULL
), pairs AS (
    SELECT q.sample_id, q.category, t.category AS vote, t.sample_id AS neighbour_id,
           (q.a - t.a) * (q.a - t.a) + (q.b - t.b) * (q.b - t.b) + (q.c - t.c) * (q.c - t.c) AS square
    FROM scaled AS q, scaled AS t
    WHERE q.is_tested AND NOT t.is_tested
    QUALIFY row_number() OVER (PARTITION BY q.sample_id ORDER BY sqrt(square), neighbour_id) <= 3
), voted AS (
    SELECT sample_id, category, list(vote ORDER BY sqrt(square), neighbour_id) AS votes, sqrt(max(square)) AS farthest
    FROM pairs
    GROUP BY sample_id, category
)
SELECT sample_id, category, if(votes[2] = votes[3], votes[2], votes[1]) AS predicted, farthest AS third_distance,
       avg((predicted <> category)::INT) OVER () AS error_rate
FROM voted
