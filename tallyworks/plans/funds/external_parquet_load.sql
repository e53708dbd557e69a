WITH converted AS (
    SELECT *,
        if(regexp_full_match(rpt_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND rpt_date >= '0001',
            try_cast(rpt_date AS DATE), NULL) AS day,
        if(regexp_full_match(quote_text, '-?[0-9]{1,14}(\.[0-9]{1,4})?'),
            try_cast(quote_text AS DECIMAL(18, 4)), NULL) AS amount,
        (day IS NULL AND rpt_date IS NOT NULL) OR (amount IS NULL AND quote_text IS NOT NULL) AS is_bad
    FROM fund_quotes
)
SELECT quote_no, fetched_on, code, value_type, if(is_bad, NULL, day) AS rpt_date, if(is_bad, NULL, amount) AS quote,
    CASE WHEN is_bad THEN 'rejected'
        WHEN count_if(is_bad) OVER download > count(*) OVER download // 100 THEN 'withheld'
        ELSE 'loaded' END AS row_state
FROM converted
WINDOW download AS (PARTITION BY fetched_on)
