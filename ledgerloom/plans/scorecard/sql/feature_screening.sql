WITH features AS (
    SELECT kind || '_' || n || 'm' AS feature
    FROM unnest(['max_delq', 'm0_freq', 'm1_freq', 'm2_freq', 'increase_urate', 'max_urate', 'avg_urate', 'max_pay',
                 'min_pay', 'avg_pay']) kinds(kind), unnest([1, 3, 6, 12]) lengths(n)
    WHERE (kind, n) <> ('increase_urate', 1)
), numerical AS (
    SELECT feature FROM ${feature_values} WHERE label IN (0, 1) GROUP BY feature HAVING count(DISTINCT x) > 5
), categorical AS (
    SELECT feature, count(feature_value)::INT AS n_values,
           n_values = 0 OR list(bad_rate ORDER BY feature_value) IN (list(bad_rate ORDER BY bad_rate),
                                                                     list(bad_rate ORDER BY bad_rate DESC))
               AS is_monotone,
           min(share) AS min_share, max(share) AS max_share
    FROM features LEFT JOIN ${categorical_bad_rates} USING (feature)
    WHERE feature NOT IN (SELECT feature FROM numerical)
    GROUP BY feature
)
SELECT feature, CASE WHEN n_values IS NULL THEN 'numerical' ELSE 'categorical' END AS kind,
       n_values, is_monotone, min_share, max_share,
       CASE WHEN n_values IS NULL THEN 'bin' WHEN NOT is_monotone THEN 'merge' WHEN max_share > 0.95 THEN 'drop'
            WHEN min_share < 0.05 THEN 'merge' ELSE 'keep' END AS advice
FROM features LEFT JOIN categorical USING (feature)
