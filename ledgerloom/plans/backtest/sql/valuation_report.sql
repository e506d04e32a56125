WITH bars AS (
    SELECT DISTINCT code, bar_date, close_price,
           unnest(['bps_stock', 'dividend_stock', 'projected_fcf', 'median_ps', 'lynch_value', 'graham_number', 'epv'])
               AS indicator
    FROM daily_bars WHERE NOT paused AND open_price > 0 AND close_price > 0
)
SELECT bar_date, b.indicator, count(*) AS codes, count(fair_value) AS valued,
       count(*) FILTER (close_price < fair_value) AS undervalued, median(close_price / fair_value) AS median_ratio
FROM bars b LEFT JOIN ${adjusted_fair_values} f
    ON f.code = b.code AND price_date = bar_date AND f.indicator = b.indicator AND fair_value > 0
GROUP BY bar_date, b.indicator
