SELECT
    user_id,
    count(*) AS total,
    count(*) FILTER (event_type = 'error') AS errors,
    min(ts) AS first_seen,
    max(ts) AS last_seen
FROM consumed_events
GROUP BY user_id
