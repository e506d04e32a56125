WITH counts AS (
    SELECT feature, bin, count(*) FILTER (label = 0) AS n_good, count(*) FILTER (label = 1) AS n_bad,
           n_good = 0 OR n_bad = 0 AS smoothed
    FROM ${account_bins} WHERE label IN (0, 1) GROUP BY feature, bin
), shares AS (
    SELECT *, (n_good + smoothed::INT / 2) / nullif(sum(n_good) OVER (PARTITION BY feature), 0) AS g,
              (n_bad + smoothed::INT / 2) / nullif(sum(n_bad) OVER (PARTITION BY feature), 0) AS b
    FROM counts
)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe, sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS iv FROM shares
