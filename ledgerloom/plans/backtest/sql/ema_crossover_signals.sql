WITH RECURSIVE bars AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY bar_date) AS n
    FROM (SELECT DISTINCT code, bar_date, close_price FROM daily_bars
          WHERE NOT paused AND open_price > 0 AND close_price > 0)
), smoothed AS (
    SELECT *, close_price AS ema FROM bars WHERE n = 1
    UNION ALL
    SELECT b.*, s.ema + (b.close_price - s.ema) * 2 / 61
    FROM smoothed s JOIN bars b ON b.code = s.code AND b.n = s.n + 1
), crossed AS (
    SELECT code, bar_date AS signal_date,
           CASE WHEN close_price - ema > 1e-9 AND lag(close_price - ema) OVER days < -1e-9 THEN 'buy'
                WHEN close_price - ema < -1e-9 AND lag(close_price - ema) OVER days > 1e-9 THEN 'sell' END AS side,
           close_price, ema
    FROM smoothed
    WINDOW days AS (PARTITION BY code ORDER BY bar_date)
)
SELECT * FROM crossed
WHERE side IS NOT NULL
QUALIFY side <> lag(side, 1, 'sell') OVER (PARTITION BY code ORDER BY signal_date)
