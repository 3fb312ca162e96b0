SELECT window_start, count(DISTINCT user_id) AS unique_users
FROM consumed_events
WHERE ts IS NOT NULL
GROUP BY window_start
