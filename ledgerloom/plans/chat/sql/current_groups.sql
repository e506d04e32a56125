SELECT contact_id AS group_id, nickname, owner_id, member_count, members
FROM ${listed_contacts}
WHERE event_type = 402 AND contact_id LIKE '%@chatroom'
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY received_at DESC, event_id DESC, place DESC) = 1
