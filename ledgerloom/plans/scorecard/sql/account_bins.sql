SELECT account_id, label, feature, len([cut FOR cut IN cuts IF cut < x])::INT AS bin
FROM (SELECT *, CASE WHEN feature LIKE 'max_delq%' THEN [0, 1]
                     WHEN feature LIKE 'm1_freq%' OR feature LIKE 'm2_freq%' THEN [0]
                     WHEN feature LIKE 'm0_freq%' OR feature LIKE 'increase%' THEN [0, 1, 3, 5]
                     ELSE [0.2, 0.4, 0.6, 0.8] END::DOUBLE[] AS cuts
      FROM ${feature_values})
