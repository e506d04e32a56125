SELECT *
FROM ${quarterly_indicators}
SEMI JOIN (SELECT * FROM ${disclosure_due_list} WHERE feed = 'indicators') USING (code, report_date)
