SELECT account_id,
       CASE WHEN loan_amount IS NULL OR loan_amount <= 0 THEN 'bad_limit'
            WHEN NOT is_complete THEN 'missing_months' ELSE 'scored' END AS status,
       score
FROM ${account_histories} LEFT JOIN ${frozen_card_scores} USING (account_id)
