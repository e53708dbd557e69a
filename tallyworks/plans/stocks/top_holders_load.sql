WITH ranked AS (
    SELECT stat_date, code,
           (row_number() OVER (PARTITION BY fetched_on, code, stat_date ORDER BY row_no))::INT AS seqno,
           fetched_on, holders.holder, holders.shares, holders.share_pct, holders.movement, holders.change_pct
    FROM company_reports
    WHERE report_kind = 'holders' AND code IS NOT NULL AND stat_date IS NOT NULL
)
SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY stat_date, code, seqno ORDER BY fetched_on) = 1
