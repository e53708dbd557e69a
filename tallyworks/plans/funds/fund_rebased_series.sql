WITH
-- include daily_net_values
SELECT code, horizon_days, nav_date, net_value,
       net_value / nullif(first_value(net_value) OVER (PARTITION BY code, horizon_days ORDER BY nav_date), 0) AS rebased
FROM daily JOIN horizons ON nav_date >= start_date
