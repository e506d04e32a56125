SELECT * FROM bot_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
