WITH span AS (
    SELECT (min(score) = max(score))::INT / 2 AS margin, min(score) - margin AS low, max(score) + margin AS high
    FROM ${frozen_card_scores} HAVING count(*) > 0
), bands AS (
    SELECT i::INT AS band, low + (high - low) * i / 10 AS lower_score, low + (high - low) * (i + 1) / 10 AS upper_score
    FROM span, range(10) numbers(i)
)
SELECT band, lower_score, upper_score, count(score) AS accounts, count(*) FILTER (label = 1) AS bads,
       avg(label) FILTER (label IN (0, 1)) AS bad_rate
FROM bands LEFT JOIN ${frozen_card_scores} ON score >= lower_score AND (score < upper_score OR band = 9)
GROUP BY band, lower_score, upper_score
