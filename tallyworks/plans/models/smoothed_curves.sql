used AS (
    SELECT sample_id, x0, y_curve FROM samples WHERE isfinite(x0) AND isfinite(y_curve)
), weighed AS (
    SELECT bandwidth, q, x0 - q AS d, y_curve AS y, exp(-pow((x0 - q) / bandwidth, 2) / 2) AS w
    FROM used, (SELECT DISTINCT x0 AS q FROM used), bandwidths
), means AS (
    SELECT bandwidth, q AS x0, sum(w * d) / sum(w) AS mean_d, sum(w * y) / sum(w) AS mean_y,
           sum(w * d * d) / sum(w) - mean_d * mean_d AS variance,
           sum(w * d * y) / sum(w) - mean_d * mean_y AS covariance
    FROM weighed
    GROUP BY bandwidth, q
), smoothed AS (
    SELECT *, if(variance >= 1e-12, mean_y - covariance / variance * mean_d, NULL) AS prediction
    FROM used JOIN means USING (x0)
)
