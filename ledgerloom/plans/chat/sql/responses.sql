SELECT request_id, event_id, port, event_type, code, error_text, received_at
FROM ${distinct_events}
WHERE request_id IS NOT NULL AND event_type NOT IN (100, 101, 102, 200, 201, 202)
  AND (event_type NOT IN (301, 303, 304, 312, 313, 315, 318) OR code = 0 OR code IS NULL)
