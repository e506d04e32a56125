SELECT call_id, event_id, request_type, event_type, coalesce(code <> 0, false) AS succeeded,
       (epoch_us(received_at) - epoch_us(sent_at)) // 1000 AS latency_ms
FROM bot_requests JOIN ${responses} USING (request_id)
WHERE epoch_us(received_at) - epoch_us(sent_at) BETWEEN 0 AND 60000000
