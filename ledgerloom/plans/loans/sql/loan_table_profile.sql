WITH present AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (line_no))) FROM loan_details)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null
), numbers AS (
    UNPIVOT (SELECT COLUMNS(['loan_term', 'loan_amt', 'undisbursed_amt', 'interest_rate', 'repay_way', 'pay_way',
                             'interest_payment', 'marriage', 'edu_level', 'monthly_income', 'rural', 'credit_level',
                             'age'])::DOUBLE
             FROM loan_details) ON COLUMNS(*) INTO NAME column_name VALUE x
)
SELECT column_name, row_count, non_null, (row_count - non_null) / nullif(row_count, 0) AS missing_rate,
       coalesce(missing_rate > 0.5, false) AS mostly_missing,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM present LEFT JOIN numbers USING (column_name), (SELECT count(*) AS row_count FROM loan_details)
GROUP BY column_name, row_count, non_null
