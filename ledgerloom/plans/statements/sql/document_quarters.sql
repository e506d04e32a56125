-- One wide row per usable download and calendar quarter, from the quarter's last position.
SELECT code,
       last_day(date_trunc('quarter', try_cast(fiscal_month || '-01' AS DATE)) + INTERVAL 2 MONTH) AS report_date,
       max(number) FILTER (item = 'Altman Z-Score') AS z_score,
       max(number) FILTER (item = 'Piotroski F-Score') AS f_score,
       max(number) FILTER (item = 'Beneish M-Score') AS m_score,
       max(number) FILTER (item = 'Tangible Book per Share') AS tangible_book_value,
       max(number) FILTER (item = 'Peter Lynch Fair Value') AS peter_lynch_value,
       max(number) FILTER (item = 'Net Current Asset Value') AS nca_value,
       max(number) FILTER (item = 'Earnings Power Value (EPV)') AS epv_value,
       nullif(max(number) FILTER (item = 'Property, Plant and Equipment'), 0) * 1000000 AS p_p_e,
       nullif(max(number) FILTER (item = 'Common Stock'), 0) * 1000000 AS common_s,
       nullif(max(number) FILTER (item = 'Preferred Stock'), 0) * 1000000 AS preferred_s,
       nullif(max(number) FILTER (item = 'Additional Paid-In Capital'), 0) * 1000000 AS a_p_i_c,
       nullif(max(number) FILTER (item = 'Treasury Stock'), 0) * 1000000 AS treasury_s,
       max(number) FILTER (item = 'Quick Ratio') AS quick_ratio,
       max(number) FILTER (item = 'Days Payable') AS days_p,
       max(number) FILTER (item = 'Days Sales Outstanding') AS days_s,
       max(number) FILTER (item = 'Days Inventory') AS days_inv,
       max(number) FILTER (item = 'Cash Conversion Cycle') AS days_cash_conversion,
       max(number) FILTER (item = 'Asset Turnover') AS asset_turnover,
       max(number) FILTER (item = 'Operating Margin %') / 100 AS operating_margin,
       max(number) FILTER (item = 'Interest Coverage') AS int_coverage,
       fetch_id, fetched_at, is_current
FROM ${document_cells}
WHERE regexp_full_match(fiscal_month, '\d{4}-(0[1-9]|1[0-2])')
GROUP BY code, fetch_id, fetched_at, is_current, pos, fiscal_month
QUALIFY row_number() OVER (PARTITION BY fetch_id, report_date ORDER BY pos DESC) = 1
