SELECT * FROM ${responses}
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, event_id DESC) = 1
