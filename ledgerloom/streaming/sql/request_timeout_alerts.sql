SELECT call_id, request_id, late.port, late.request_type, deadline
FROM ${request_timeout_stream} late JOIN bot_requests USING (call_id)
WHERE deadline + INTERVAL 10 MINUTE
    < greatest((SELECT max(sent_at) FROM bot_requests), (SELECT max(received_at) FROM ${responses}))
