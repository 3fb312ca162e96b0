SELECT * REPLACE (timezone('UTC', ts) AS ts)
FROM archived_events
WHERE user_id IS NOT NULL AND event_type IS NOT NULL
