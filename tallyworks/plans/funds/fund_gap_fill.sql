WITH
-- include daily_net_values
SELECT code, nav_date, net_value, is_filled FROM daily
