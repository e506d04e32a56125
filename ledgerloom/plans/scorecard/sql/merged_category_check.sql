WITH merged AS (
    SELECT feature, least(x, CASE WHEN feature LIKE 'max_delq%' THEN 2 ELSE 1 END)::INT AS bin,
           count(*) AS accounts, count(*) / sum(count(*)) OVER whole AS share, avg(label) AS bad_rate,
           (min(label) = max(label))::INT / 2 AS smoothing,
           (sum(1 - label) + smoothing) / nullif(sum(sum(1 - label)) OVER whole, 0) AS g,
           (sum(label) + smoothing) / nullif(sum(sum(label)) OVER whole, 0) AS b
    FROM ${feature_values}
    WHERE label IN (0, 1)
      AND feature IN ('max_delq_1m', 'max_delq_3m', 'max_delq_6m', 'm1_freq_3m', 'm2_freq_3m', 'm2_freq_12m')
    GROUP BY feature, bin
    WINDOW whole AS (PARTITION BY feature)
), checks AS (
    SELECT feature, sum((g - b) * ln(g / b)) AS iv,
           list(bad_rate ORDER BY bin) IN (list(bad_rate ORDER BY bad_rate),
                                           list(bad_rate ORDER BY bad_rate DESC)) AS is_monotone
    FROM merged GROUP BY feature
)
SELECT feature, bin, accounts, share, bad_rate, is_monotone, ln(g / b) AS woe, iv
FROM merged JOIN checks USING (feature)
