SELECT cust_id, count(DISTINCT loan_type) AS no_loan_types, count(*) AS no_loan,
       max(loan_term) AS max_loan_term, min(loan_term) AS min_loan_term, avg(loan_term) AS mean_loan_term,
       sum(loan_amt) AS total_loan_amt, avg(loan_amt) AS mean_loan_amt,
       sum(undisbursed_amt) AS total_undisbursed_amt, avg(undisbursed_amt) AS mean_undisbursed_amt,
       min(interest_rate) AS min_interest_rate, max(interest_rate) AS max_interest_rate,
       total_undisbursed_amt / nullif(total_loan_amt, 0) AS total_undisbursed_to_loan,
       mean_undisbursed_amt / nullif(mean_loan_amt, 0) AS mean_undisbursed_to_loan
FROM ${loan_csv_ingest}
WHERE cust_id IS NOT NULL
GROUP BY cust_id
