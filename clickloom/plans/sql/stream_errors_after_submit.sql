SELECT
    s.topic,
    s.partition_no,
    s.record_offset,
    s.page_url,
    s.ts AS submitted_at,
    count(*) AS errors,
    min(e.ts) AS first_error_at
FROM consumed_events s JOIN consumed_events e USING (user_id, session_id)
WHERE s.event_type = 'form_submit' AND e.event_type = 'error' AND e.ts BETWEEN s.ts AND s.ts + INTERVAL 1 MINUTE
GROUP BY ALL
