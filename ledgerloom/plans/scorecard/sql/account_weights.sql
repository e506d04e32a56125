SELECT account_id, label, feature, coalesce(woe, 0) AS woe
FROM ${account_bins} LEFT JOIN ${feature_woe_table} USING (feature, bin)
