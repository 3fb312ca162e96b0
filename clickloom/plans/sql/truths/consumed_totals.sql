SELECT 'total_events' AS name, count(*) AS figure FROM consumed_events
UNION ALL
SELECT 'total_unique_users', count(DISTINCT user_id) FROM consumed_events
UNION ALL
SELECT 'total_errors', count(ts) FROM consumed_events WHERE event_type = 'error'
