SELECT table_name, if(source_rows = 0, 'skip', planned) AS copy_mode, source_rows, copied_rows
FROM (
    SELECT 'customer', 'filtered', count(*), count(*) FILTER (c_mktsegment <> 'HOUSEHOLD') FROM customer
    UNION ALL SELECT 'supplier', 'full', count(*), count(*) FROM supplier
    UNION ALL SELECT 'orders', 'full', count(*), count(*) FROM orders
    UNION ALL SELECT 'lineitem', 'full', count(*), count(*) FROM lineitem
) AS counts(table_name, planned, source_rows, copied_rows)
