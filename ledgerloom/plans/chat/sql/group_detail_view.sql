SELECT group_id, g.nickname AS group_name, owner_id, member_count AS stated_count,
       count(member_id)::INT AS listed_count, coalesce(member_count = count(member_id), false) AS count_matches,
       coalesce(list(member_id ORDER BY member_id) FILTER (member_id IS NOT NULL), []) AS member_ids
FROM ${current_groups} g LEFT JOIN ${group_member_roster} USING (group_id)
GROUP BY group_id, g.nickname, owner_id, member_count
