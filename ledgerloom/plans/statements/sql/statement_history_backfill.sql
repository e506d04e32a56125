SELECT * EXCLUDE (fetched_at, is_current)
FROM ${document_quarters}
QUALIFY row_number() OVER (PARTITION BY code, report_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
