WITH months AS (
    SELECT account_id, t::INT AS month_no, spend[t] AS spend, payment[t] AS payment, owed[t] AS opening_balance,
           CASE WHEN delq3[t] = 1 THEN 3 WHEN delq2[t] = 1 THEN 2 WHEN delq1[t] = 1 THEN 1 ELSE 0 END AS delq_stage,
           CASE WHEN loan_amount > 0 THEN h.spend[t] / loan_amount END AS urate
    FROM ${account_histories} h, range(1, 13) months(t)
)
SELECT *,
       CASE WHEN month_no >= 3 THEN max(delq_stage) OVER recent END AS max_delq_3m,
       CASE WHEN count(urate) OVER recent = 3 THEN avg(urate) OVER recent END AS avg_urate_3m,
       CASE WHEN count(payment + opening_balance) OVER recent < 3 THEN NULL
            WHEN sum(opening_balance) OVER recent > 0 THEN sum(payment) OVER recent / sum(opening_balance) OVER recent
            ELSE 1 END AS avg_pay_3m
FROM months
WINDOW recent AS (PARTITION BY account_id ORDER BY month_no ROWS 2 PRECEDING)
