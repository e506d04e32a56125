WITH changes AS (
    SELECT event_id, received_at, member_change.* FROM ${distinct_events} WHERE event_type = 204
), signed AS (
    SELECT event_id, unnest(joiners) AS member_id, 1 AS delta, group_id, received_at FROM changes
    UNION
    SELECT event_id, unnest(leavers), -1, group_id, received_at FROM changes
)
SELECT *, sum(delta) OVER (PARTITION BY group_id ORDER BY received_at, event_id)::BIGINT AS net_change
FROM signed
WHERE member_id IS NOT NULL AND group_id IS NOT NULL
