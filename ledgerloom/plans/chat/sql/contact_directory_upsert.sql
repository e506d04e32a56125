SELECT port, contact_id, nickname, remark, sex, contact_id LIKE '%@chatroom' AS is_group, received_at AS updated_at
FROM ${listed_contacts}
WHERE contact_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY port, contact_id ORDER BY received_at DESC, event_id DESC, place DESC) = 1
