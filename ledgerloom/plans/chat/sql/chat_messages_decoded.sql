WITH split AS (
    SELECT *, from_id LIKE '%@chatroom' AS in_group, strpos(content, ':' || chr(10)) AS cut FROM ${batch_messages}
)
SELECT event_id, pos, port, received_at,
       to_timestamp(CASE WHEN sent_epoch >= 0 AND sent_epoch < 253402300800 THEN sent_epoch END) AS sent_at,
       from_id, to_id,
       CASE WHEN in_group THEN from_id WHEN to_id LIKE '%@chatroom' THEN to_id END AS group_id,
       CASE WHEN NOT in_group THEN '' WHEN cut > 0 THEN left(content, cut - 1) ELSE content END AS member,
       msg_type,
       CASE msg_type WHEN 1 THEN 'text' WHEN 3 THEN 'image' WHEN 37 THEN 'friend_request' WHEN 43 THEN 'video'
                     WHEN 47 THEN 'emoji' WHEN 49 THEN 'xml' WHEN 10000 THEN 'system' ELSE 'other' END AS kind,
       CASE WHEN in_group AND cut > 0 THEN substr(content, cut + 2) ELSE content END AS body
FROM split
