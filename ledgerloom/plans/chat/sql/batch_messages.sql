SELECT event_id, pos, port, received_at, m.sent_epoch, coalesce(m.from_id, '') AS from_id,
       coalesce(m.to_id, '') AS to_id, coalesce(m.msg_type, 0) AS msg_type, coalesce(m.content, '') AS content
FROM (SELECT event_id, port, received_at, unnest(messages) AS m, (generate_subscripts(messages, 1) - 1)::INT AS pos
      FROM ${distinct_events} WHERE event_type = 202)
