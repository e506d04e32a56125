SELECT group_id, m.member_id, m.nickname, coalesce(m.member_id = owner_id, false) AS is_owner
FROM (SELECT group_id, owner_id, unnest(members) AS m, generate_subscripts(members, 1) AS place FROM ${current_groups})
WHERE m.member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY group_id, m.member_id ORDER BY place DESC) = 1
