WITH
-- include cpu_samples
SELECT a.cluster_name, a.hostname AS host_a, b.hostname AS host_b,
       avg((a.cpu_user < b.cpu_user)::INT) AS p_less,
       avg((a.cpu_user = b.cpu_user)::INT) AS p_equal,
       avg((a.cpu_user > b.cpu_user)::INT) AS p_greater
FROM loads AS a JOIN loads AS b ON a.cluster_name = b.cluster_name AND a.hostname < b.hostname
GROUP BY ALL
