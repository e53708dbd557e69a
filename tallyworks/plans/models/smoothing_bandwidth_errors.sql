WITH bandwidths AS (SELECT unnest([0.01, 1, 10])::DOUBLE AS bandwidth),
-- include smoothed_curves
SELECT bandwidth, count(prediction) AS n_rows, sum(pow(y_curve - prediction, 2)) AS rss
FROM bandwidths LEFT JOIN smoothed USING (bandwidth)
GROUP BY bandwidth
