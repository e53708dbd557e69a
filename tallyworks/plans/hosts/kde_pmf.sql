WITH
-- include cpu_samples
, hosts AS (
    SELECT hostname, min(cpu_user) AS low, max(cpu_user) AS high,
           stddev_samp(cpu_user) * pow(count(*), -0.2) AS bandwidth
    FROM loads
    GROUP BY hostname
    HAVING low < high
), weighed AS (
    SELECT hostname, point_no, x, bandwidth, sum(exp(-pow((x - cpu_user) / bandwidth, 2) / 2)) AS weight
    FROM (SELECT *, i::INT AS point_no, low + (high - low) * i / 100 AS x FROM hosts, range(101) AS grid(i))
    JOIN loads USING (hostname)
    GROUP BY ALL
)
SELECT * EXCLUDE (weight), weight / sum(weight) OVER (PARTITION BY hostname) AS p FROM weighed
