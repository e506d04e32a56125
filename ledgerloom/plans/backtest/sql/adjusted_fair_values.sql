WITH days AS (
    SELECT * REPLACE (try_cast(price_date AS DATE) AS price_date)
    FROM price_fair
    WHERE regexp_full_match(price_date, '\d{4}-\d{2}-\d{2}') AND year(try_cast(price_date AS DATE)) > 0
    QUALIFY row_number() OVER (PARTITION BY code, price_fair.price_date ORDER BY line_no DESC) = 1
)
SELECT code, price_date,
       unnest(['bps_stock', 'dividend_stock', 'projected_fcf', 'median_ps', 'lynch_value', 'graham_number', 'epv'])
           AS indicator,
       price, price_f,
       unnest([bps_stock, dividend_stock, projected_fcf, median_ps, lynch_value, graham_number, epv]) * f_factor
           AS fair_value
FROM days
