WITH loaded AS (
    SELECT 'indicators' AS feed, code, report_date FROM ${quarterly_indicator_load}
    UNION ALL
    SELECT 'statements', code, report_date FROM ${quarterly_statement_load}
)
SELECT feed, code, report_date, period, min(due_date) AS first_due_date,
       (DATE '2014-09-02' - min(due_date))::INT AS days_waiting
FROM ${disclosure_due_list} ANTI JOIN loaded USING (feed, code, report_date)
GROUP BY feed, code, report_date, period
