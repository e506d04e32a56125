-- One row per usable account and feature.
WITH spans AS (
    SELECT account_id, label, n, spend[13 - n:] AS spent, payment[13 - n:] AS paid, owed[13 - n:] AS due,
           delq1[13 - n:] AS d1, delq2[13 - n:] AS d2, delq3[13 - n:] AS d3,
           [spend[t] / loan_amount FOR t IN range(13 - n, 13)] AS urates,
           [CASE WHEN owed[t] > 0 THEN payment[t] / owed[t] ELSE 1 END FOR t IN range(13 - n, 13)] AS pay_ratios
    FROM ${account_histories}, (VALUES (1), (3), (6), (12)) lengths(n)
    WHERE loan_amount > 0 AND is_complete
), kinds AS (
    SELECT account_id, label, n,
           CASE WHEN 1 IN d3 THEN 3 WHEN 1 IN d2 THEN 2 WHEN 1 IN d1 THEN 1 ELSE 0 END AS max_delq,
           list_sum(d1) AS m0_freq, list_sum(d2) AS m1_freq, list_sum(d3) AS m2_freq,
           list_sum([(spent[t] > spent[t - 1])::INT FOR t IN range(2, n + 1)]) AS increase_urate,
           list_max(urates) AS max_urate, list_avg(urates) AS avg_urate,
           list_max(pay_ratios) AS max_pay, list_min(pay_ratios) AS min_pay,
           CASE WHEN list_sum(due) > 0 THEN list_sum(paid) / list_sum(due) ELSE 1 END AS avg_pay
    FROM spans
)
SELECT account_id, label, kind || '_' || n || 'm' AS feature, round(x, 9) AS x
FROM (UNPIVOT kinds ON COLUMNS(* EXCLUDE (account_id, label, n))::DOUBLE INTO NAME kind VALUE x)
