SELECT group_id, to_timestamp(epoch(sent_at)::BIGINT // 3600 * 3600) AS hour_start, kind,
       count(*) AS message_count, max(sent_at) AS last_sent_at
FROM ${chat_messages_decoded}
WHERE group_id IS NOT NULL AND sent_at IS NOT NULL
GROUP BY ALL
