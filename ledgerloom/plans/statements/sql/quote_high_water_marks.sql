WITH last_bars AS (
    SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY code ORDER BY bar_date DESC) = 1
)
SELECT code, table_mark, greatest(DATE '2014-09-02' - table_mark, 0)::INT AS pending_days,
       bar_date AS last_bar_date, close_price AS last_close, (table_mark - bar_date)::INT AS days_behind
FROM stock LEFT JOIN last_bars USING (code), (SELECT max(bar_date) AS table_mark FROM daily_bars)
