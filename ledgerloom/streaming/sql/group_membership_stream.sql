WITH named AS (
    SELECT group_id, member_id, received_at, event_id, bool_or(delta = 1) AS joins, bool_or(delta = -1) AS leaves
    FROM ${member_change_log} GROUP BY ALL
)
SELECT group_id, member_id, last(joins AND NOT leaves ORDER BY received_at, event_id) AS is_member,
       max(received_at) AS changed_at, count(*) FILTER (joins) AS join_count, count(*) FILTER (leaves) AS leave_count
FROM named
GROUP BY group_id, member_id
