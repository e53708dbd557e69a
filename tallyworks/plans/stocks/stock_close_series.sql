WITH
-- include first_bars
SELECT code, count(*)::INT AS n_days,
       list(tran_date ORDER BY tran_date) AS tran_dates, list(close_price ORDER BY tran_date) AS closes
FROM bars
WHERE isfinite(close_price)
GROUP BY code
