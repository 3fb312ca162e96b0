WITH timed AS (
    SELECT DISTINCT date_trunc('minute', ts) AS window_start, user_id FROM counted_events WHERE ts IS NOT NULL
)
SELECT m.window_start, count(DISTINCT user_id) AS unique_users
FROM (SELECT DISTINCT window_start FROM timed) m
    JOIN timed e ON e.window_start BETWEEN m.window_start - INTERVAL 59 MINUTE AND m.window_start
GROUP BY m.window_start
