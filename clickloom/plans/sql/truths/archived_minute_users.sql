SELECT date_trunc('minute', ts) AS window_start, count(DISTINCT user_id) AS unique_users
FROM counted_events
WHERE ts IS NOT NULL
GROUP BY window_start
