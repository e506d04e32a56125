SELECT feature, x AS feature_value, count(*) AS accounts, sum(label)::BIGINT AS bads, sum(label) / count(*) AS bad_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM ${feature_values}
WHERE label IN (0, 1)
GROUP BY feature, x
QUALIFY count(*) OVER (PARTITION BY feature) <= 5
