WITH
-- include daily_net_values
, grown AS (
    SELECT code, horizon_days, start_date,
           arg_max(net_value, nav_date) / nullif(arg_min(net_value, nav_date), 0) AS growth
    FROM daily JOIN horizons ON nav_date >= start_date
    GROUP BY ALL
)
SELECT code, horizon_days, rate::INT AS rate_pct, start_date, growth,
       1 + horizon_days / 360 * rate / 100 AS line_end, growth / line_end AS relative_growth
FROM grown, range(6) AS rates(rate)
