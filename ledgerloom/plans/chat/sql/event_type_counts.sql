SELECT make_timestamp(epoch_us(received_at))::DATE AS event_date, event_type,
       coalesce(event_name, 'unknown') AS event_name, count(*) AS event_count, count(DISTINCT port) AS port_count,
       count(*) FILTER (event_type >= 300 AND (code = 0 OR code IS NULL)) AS failures
FROM ${distinct_events} LEFT JOIN event_codes USING (event_type)
GROUP BY ALL
