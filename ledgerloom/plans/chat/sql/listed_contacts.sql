SELECT event_id, event_type, port, received_at, place, contact.*
FROM (SELECT event_id, event_type, port, received_at, unnest(contacts) AS contact,
             generate_subscripts(contacts, 1) AS place
      FROM ${distinct_events} WHERE event_type IN (401, 402) AND code <> 0)
