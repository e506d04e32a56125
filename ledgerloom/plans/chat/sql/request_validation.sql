WITH checked AS (
    SELECT *, coalesce(target_id, '') AS target,
           CASE WHEN request_type = 306 AND target NOT LIKE '%chatroom' THEN 'not_a_group'
                WHEN request_type = 315 AND target NOT LIKE '%,%' THEN 'too_few_members'
                WHEN request_type = 304 AND len(string_split(file_path, chr(92))) > 8 THEN 'path_too_deep'
                WHEN request_type = 1 AND coalesce(group_id, '') = '' THEN 'group_missing' END AS reason
    FROM bot_requests
)
SELECT call_id, request_type, reason IS NULL AS is_valid, reason,
       CASE WHEN request_type = 303 AND target LIKE '%chatroom' THEN coalesce(at_ids, '') ELSE '' END AS at_ids
FROM checked
