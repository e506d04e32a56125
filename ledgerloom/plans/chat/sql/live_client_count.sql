SELECT *, sum(delta) OVER (ORDER BY received_at, event_id)::BIGINT AS live_clients
FROM (SELECT event_id, port, received_at, CASE event_type WHEN 100 THEN 1 ELSE -1 END AS delta
      FROM ${distinct_events} WHERE event_type IN (100, 102))
