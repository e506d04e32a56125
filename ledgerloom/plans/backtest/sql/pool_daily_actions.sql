WITH days AS (
    SELECT list_id, bar_date, count(*) FILTER (side = 'buy') AS buys, count(*) FILTER (side = 'sell') AS sells
    FROM (SELECT DISTINCT list_id, code FROM watch_lists) w
    JOIN (SELECT DISTINCT code, bar_date FROM daily_bars) b USING (code)
    LEFT JOIN ${crossover_orders} o ON o.code = b.code AND order_date = bar_date
    GROUP BY list_id, bar_date
)
SELECT *, sum(buys - sells) OVER (PARTITION BY list_id ORDER BY bar_date)::BIGINT AS open_positions,
       buys = 0 AND sells = 0 AS no_action
FROM days
