WITH
-- include first_bars
, used AS (SELECT * FROM bars WHERE isfinite(change_rate))
SELECT recent.code, recent.tran_date, recent.change_rate, count(past.code) AS n_history,
       avg((past.change_rate <= recent.change_rate)::INT) AS cum_p
FROM used AS recent
LEFT JOIN used AS past ON past.code = recent.code AND past.tran_date < DATE '2024-10-01'
WHERE recent.tran_date >= DATE '2024-10-01'
GROUP BY ALL
