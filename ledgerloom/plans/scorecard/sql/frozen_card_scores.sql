SELECT account_id, label, -1.800796 + sum(coef * woe ORDER BY feature) AS log_odds, 500 - 50 / ln(2) * log_odds AS score
FROM ${account_weights} JOIN ${approved_coefficients} USING (feature)
GROUP BY account_id, label
