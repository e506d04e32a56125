SELECT cust_id, list(line_no ORDER BY line_no) AS line_nos, list(loan_type ORDER BY line_no) AS loan_types,
       list(loan_term ORDER BY line_no) AS loan_terms, list(loan_amt ORDER BY line_no) AS loan_amts,
       list(interest_rate ORDER BY line_no) AS interest_rates,
       first(gender ORDER BY line_no) AS gender, first(age ORDER BY line_no) AS age,
       first(marriage ORDER BY line_no) AS marriage, first(rural ORDER BY line_no) AS rural
FROM ${loan_csv_ingest}
WHERE cust_id IS NOT NULL
GROUP BY cust_id
