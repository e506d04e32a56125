-- The area under the curve comes from the goods' rank sum, ties sharing their mean rank.
WITH ranked AS (
    SELECT label, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank,
           sum(label) OVER by_score / nullif(sum(label) OVER (), 0) AS bad_share,
           sum(1 - label) OVER by_score / nullif(sum(1 - label) OVER (), 0) AS good_share
    FROM ${frozen_card_scores}
    WHERE label IN (0, 1)
    WINDOW by_score AS (ORDER BY round(score, 6))
)
SELECT count(*) FILTER (label = 0) AS n_good, count(*) FILTER (label = 1) AS n_bad,
       max(abs(bad_share - good_share)) AS ks,
       (sum(mean_rank) FILTER (label = 0) - n_good * (n_good + 1) / 2) / nullif(n_good * n_bad, 0) AS auc,
       2 * auc - 1 AS ar
FROM ranked
