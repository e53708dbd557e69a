WITH firsts AS (
    SELECT *, performance AS a, balance AS b, profit AS p, cashflow AS c
    FROM company_reports
    WHERE report_kind IN ('performance', 'balance', 'profit', 'cashflow') AND code IS NOT NULL AND stat_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_kind, stat_date, code ORDER BY fetched_on, row_no) = 1
), listed AS (
    SELECT *, CASE report_kind
        WHEN 'performance' THEN [a.eps, a.revenue, a.revenue_yoy, a.revenue_qoq, a.net_profit, a.net_profit_yoy,
                                 a.net_profit_qoq, a.net_asset_per_share, a.roe, a.cash_flow_per_share, a.gross_margin]
        WHEN 'balance' THEN [b.cash, b.receivable, b.inventory, b.asset, b.asset_yoy, b.payable, b.advances, b.debt,
                             b.debt_yoy, b.debt_ratio, b.equity]
        WHEN 'profit' THEN [p.net_profit, p.net_profit_yoy, p.revenue, p.revenue_yoy, p.operating_expense,
                            p.sale_expense, p.admin_expense, p.financial_expense, p.total_expense,
                            p.operating_profit, p.total_profit]
        ELSE [c.net_flow, c.net_flow_yoy, c.operating_flow, c.operating_share, c.investing_flow, c.investing_share,
              c.financing_flow, c.financing_share]
    END AS reported
    FROM firsts
)
SELECT report_kind, stat_date, code, fetched_on, short_name,
       if(report_kind = 'performance', coalesce(industry, ''), NULL) AS industry,
       [if(figure IS NULL OR isnan(figure), 0, figure) FOR figure IN reported] AS figures
FROM listed
