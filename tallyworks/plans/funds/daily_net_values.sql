valid AS (
    SELECT code, quote_no, try_cast(rpt_date AS DATE) AS quoted_on, try_cast(quote_text AS DOUBLE) AS amount,
           coalesce(value_type = 'revenue', false) AS is_income
    FROM fund_quotes
    WHERE regexp_full_match(rpt_date, '\d{4}-\d\d-\d\d') AND rpt_date >= '0001' AND quoted_on IS NOT NULL
      AND regexp_full_match(quote_text, '-?[0-9]+(\.[0-9]+)?')
    QUALIFY row_number() OVER (PARTITION BY code, quoted_on ORDER BY quote_no) = 1
), stretches AS (
    SELECT *, count(*) FILTER (NOT is_income) OVER (PARTITION BY code ORDER BY quoted_on) AS stretch FROM valid
), quoted AS (
    SELECT code, quoted_on,
           product(if(is_income, 1 + amount / 10000, amount)) OVER (PARTITION BY code, stretch ORDER BY quoted_on) AS v
    FROM stretches
), calendar AS (
    SELECT code, unnest(generate_series(min(quoted_on), max(quoted_on), INTERVAL 1 DAY))::DATE AS nav_date
    FROM quoted
    GROUP BY code
), daily AS (
    SELECT calendar.code, nav_date, a.quoted_on < nav_date AS is_filled,
           if(is_filled, a.v + (b.v - a.v) * (nav_date - a.quoted_on) / (b.quoted_on - a.quoted_on), a.v) AS net_value
    FROM calendar
    ASOF JOIN quoted AS a ON a.code = calendar.code AND nav_date >= a.quoted_on
    ASOF JOIN quoted AS b ON b.code = calendar.code AND nav_date <= b.quoted_on
), horizons AS (
    SELECT horizon_days, DATE '2024-12-31' - (horizon_days + 1) AS start_date
    FROM (VALUES (365), (180), (60), (30)) AS lengths(horizon_days)
)
