WITH bandwidths AS (SELECT 0.03::DOUBLE AS bandwidth),
-- include smoothed_curves
SELECT sample_id, prediction, sum(pow(y_curve - prediction, 2)) OVER () AS rss FROM smoothed
