SELECT * EXCLUDE (business_type_name, marriage_interpret, edu_level, monthly_income, job, industry)
         REPLACE (coalesce(interest_payment, 9) AS interest_payment, coalesce(credit_level, 9) AS credit_level)
FROM loan_details
QUALIFY line_no = min(line_no) OVER (PARTITION BY cust_id, loan_type, loan_term, start_date, end_date, loan_amt,
                                                  undisbursed_amt, business_type_code)
