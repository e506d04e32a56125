SELECT call_id, request_type,
       CASE WHEN event_id IS NULL THEN 'pending' WHEN code <> 0 THEN 'succeeded' ELSE 'failed' END AS status,
       event_id, (epoch_us(received_at) - epoch_us(sent_at)) // 1000 AS latency_ms
FROM bot_requests c LEFT JOIN ${responses} r ON r.request_id = c.request_id AND received_at >= sent_at
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY received_at DESC, event_id DESC) = 1
