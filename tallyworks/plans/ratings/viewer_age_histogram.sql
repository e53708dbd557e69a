WITH extent AS (
    SELECT count(age) AS n,
           min(age) - if(min(age) = max(age), 0.5, 0)::DOUBLE AS low,
           max(age) + if(min(age) = max(age), 0.5, 0)::DOUBLE AS high
    FROM viewers
), counts AS (
    SELECT least(floor(20 * (age - low) / (high - low)), 19) AS bin_no, count(*) AS n_viewers
    FROM viewers, extent
    WHERE age IS NOT NULL
    GROUP BY ALL
)
SELECT bins.bin_no::INT AS bin_no,
       low + bins.bin_no * (high - low) / 20 AS bin_start,
       low + (bins.bin_no + 1) * (high - low) / 20 AS bin_end,
       coalesce(n_viewers, 0) AS n_viewers,
       coalesce(n_viewers, 0) / (n * (high - low) / 20) AS density
FROM extent, range(20) AS bins(bin_no)
LEFT JOIN counts ON counts.bin_no = bins.bin_no
WHERE n > 0
