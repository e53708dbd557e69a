SELECT fetched_on AS stat_date, code, short_name, industry,
       basics.profit AS net_profit, basics.total_cap AS market_value, basics.float_cap AS circulation_market_value,
       basics.pe AS pe_ratio, basics.pb AS pb_ratio, basics.roe AS roe,
       basics.gross_margin AS gross_profit_ratio, basics.net_margin AS net_profit_ratio
FROM company_reports
WHERE report_kind = 'basics' AND code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fetched_on, code ORDER BY row_no) = 1
