WITH best AS (
    SELECT feature, coef, max(-50 / ln(2) * coef * woe) AS most
    FROM ${approved_coefficients} LEFT JOIN ${feature_woe_table} USING (feature) GROUP BY feature, coef
), weighed AS (
    SELECT account_id, feature, bin, IF(n_good IS NULL, 0, woe) AS weight, -50 / ln(2) * coef * weight AS points,
           IF(points IS NULL, NULL, greatest(most - points, 0)) AS points_lost
    FROM ${account_bins} JOIN best USING (feature) LEFT JOIN ${feature_woe_table} USING (feature, bin)
)
SELECT account_id, feature, bin, weight AS woe, points, points_lost,
       IF(round(points_lost, 6) > 0,
          row_number() OVER (PARTITION BY account_id ORDER BY round(points_lost, 6) DESC, feature), NULL)::INT
           AS reason_no
FROM weighed
