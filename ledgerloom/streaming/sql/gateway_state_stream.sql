SELECT port,
       last(pid ORDER BY received_at, event_id) FILTER (event_type = 100) AS pid,
       coalesce(last(event_type ORDER BY received_at, event_id) FILTER (event_type <> 102) = 200, false) AS logged_in,
       coalesce(last(event_type ORDER BY received_at, event_id) FILTER (event_type < 200) = 100, false) AS connected,
       max(received_at) AS changed_at
FROM bot_events
WHERE event_type IN (100, 102, 200, 201)
GROUP BY port
