SELECT list_id, code, report_date,
    CASE WHEN NOT list_contains(feeds, 'indicators') THEN 'not_due' WHEN has_indicators THEN 'loaded' ELSE 'waiting' END
        AS indicator_status,
    CASE WHEN NOT list_contains(feeds, 'statements') THEN 'not_due' WHEN has_statement THEN 'loaded' ELSE 'waiting' END
        AS statement_status,
    bps, roe_ttm, cfo_ttm, z_score, peter_lynch_value
FROM (SELECT code, report_date, list(feed) AS feeds FROM ${disclosure_due_list} GROUP BY ALL)
JOIN (SELECT DISTINCT list_id, code FROM watch_lists) USING (code)
LEFT JOIN (SELECT *, true AS has_indicators FROM ${quarterly_indicator_load}) USING (code, report_date)
LEFT JOIN (SELECT *, true AS has_statement FROM ${quarterly_statement_load}) USING (code, report_date)
