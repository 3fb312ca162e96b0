SELECT ts::DATE AS event_date, count(*) AS events_per_user
FROM counted_events
WHERE ts IS NOT NULL
GROUP BY event_date, user_id
