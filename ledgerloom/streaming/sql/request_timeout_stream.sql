WITH answered AS (
    SELECT call_id, calls.port, request_type, sent_at, sent_at + INTERVAL 60 SECOND AS deadline, event_id, received_at
    FROM bot_requests calls LEFT JOIN ${responses} r ON r.request_id = calls.request_id AND received_at >= sent_at
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY received_at, event_id) = 1
)
SELECT call_id, port, request_type, deadline,
       CASE WHEN event_id IS NOT NULL THEN 'answered_late'
            WHEN deadline < (SELECT max(sent_at) FROM bot_requests) THEN 'timed_out'
            WHEN deadline < (SELECT max(received_at) FROM bot_events) THEN 'timed_out'
            ELSE 'pending' END AS status,
       event_id, (epoch_us(received_at) - epoch_us(sent_at)) // 1000 AS latency_ms
FROM answered
WHERE received_at IS NULL OR received_at > deadline
