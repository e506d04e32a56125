SELECT fetch_id, item, code, column_name
FROM ${parsed_documents}, (VALUES
    ('Altman Z-Score', 'z_score'),
    ('Piotroski F-Score', 'f_score'),
    ('Beneish M-Score', 'm_score'),
    ('Tangible Book per Share', 'tangible_book_value'),
    ('Peter Lynch Fair Value', 'peter_lynch_value'),
    ('Net Current Asset Value', 'nca_value'),
    ('Earnings Power Value (EPV)', 'epv_value'),
    ('Property, Plant and Equipment', 'p_p_e'),
    ('Common Stock', 'common_s'),
    ('Preferred Stock', 'preferred_s'),
    ('Additional Paid-In Capital', 'a_p_i_c'),
    ('Treasury Stock', 'treasury_s'),
    ('Quick Ratio', 'quick_ratio'),
    ('Days Payable', 'days_p'),
    ('Days Sales Outstanding', 'days_s'),
    ('Days Inventory', 'days_inv'),
    ('Cash Conversion Cycle', 'days_cash_conversion'),
    ('Asset Turnover', 'asset_turnover'),
    ('Operating Margin %', 'operating_margin'),
    ('Interest Coverage', 'int_coverage')
) required(item, column_name)
WHERE status = 'usable' AND NOT list_contains([trim(name, ' ') FOR name IN map_keys(quarterly)], item)
