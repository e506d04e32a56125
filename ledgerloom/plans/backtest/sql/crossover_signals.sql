WITH bars AS (
    SELECT DISTINCT code, bar_date, open_price, close_price FROM daily_bars
    WHERE NOT paused AND open_price > 0 AND close_price > 0
), crossed AS (
    SELECT b.code, bar_date AS signal_date, close_price, fair_value,
           CASE WHEN close_price > fair_value AND lag(close_price < fair_value) OVER days THEN 'buy'
                WHEN close_price < fair_value AND lag(close_price > fair_value) OVER days THEN 'sell' END AS side,
           lead(bar_date) OVER days AS order_date, lead(open_price) OVER days AS order_price
    FROM bars b
    LEFT JOIN ${adjusted_fair_values} f ON f.code = b.code AND price_date = bar_date AND indicator = 'bps_stock'
    WINDOW days AS (PARTITION BY b.code ORDER BY bar_date)
)
SELECT * FROM crossed
WHERE side IS NOT NULL
QUALIFY side <> lag(side, 1, 'sell') OVER (PARTITION BY code ORDER BY signal_date)
