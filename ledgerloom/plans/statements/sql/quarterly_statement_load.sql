SELECT * EXCLUDE (fetch_id, fetched_at, is_current)
FROM ${document_quarters}
SEMI JOIN (SELECT * FROM ${disclosure_due_list} WHERE feed = 'statements') USING (code, report_date)
WHERE is_current
