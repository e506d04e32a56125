SELECT code, right(code, 2) || 'SE:' || left(code, 6) AS vendor_symbol, count(DISTINCT list_id) AS list_count, ipo_date
FROM watch_lists JOIN stock USING (code)
GROUP BY code, ipo_date
