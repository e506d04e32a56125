WITH candidates AS (
    SELECT *, try_cast(written AS DOUBLE) AS bps
    FROM (SELECT *, vals[list_position(indicators, 'BPS')] AS written FROM ${valid_replies})
    WHERE regexp_full_match(written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(bps)
)
SELECT b.code, bar_date, close_price, report_date, bps
FROM (SELECT DISTINCT code, bar_date, close_price FROM daily_bars) b
LEFT JOIN candidates c ON c.code = b.code AND make_timestamp(epoch_us(fetched_at))::DATE < bar_date
QUALIFY row_number() OVER (PARTITION BY b.code, bar_date ORDER BY report_date DESC, fetched_at DESC, fetch_id DESC) = 1
