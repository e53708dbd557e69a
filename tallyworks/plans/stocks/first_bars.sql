bars AS (
    SELECT * FROM stock_bars
    WHERE tran_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, tran_date ORDER BY bar_no) = 1
)
