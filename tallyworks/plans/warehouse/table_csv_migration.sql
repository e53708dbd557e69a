WITH cells AS (
    SELECT 'viewers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM viewers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fund_quotes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fund_quotes) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'warehouse_log', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM warehouse_log) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(nullif(cell, '')) AS n_nulls,
       count(DISTINCT nullif(cell, '')) AS n_distinct,
       if(column_name IN ('user_id', 'age', 'quote_no', 'fetched_on', 'log_no', 'logged_at'),
          NULL, coalesce(sum(length(cell)), 0))::BIGINT AS n_chars
FROM cells
GROUP BY table_name, column_name
