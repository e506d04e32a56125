SELECT code, report_date, bps, eps_ttm, dividend_before_tax, roe_ttm, fetch_id IS NOT NULL AS has_statement,
       tangible_book_value, peter_lynch_value, epv_value, z_score
FROM ${quarterly_indicators} LEFT JOIN ${statement_history_backfill} USING (code, report_date)
