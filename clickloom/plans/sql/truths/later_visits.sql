SELECT
    user_id,
    session_id,
    min(ts) AS started_at,
    coalesce(max(ts) FILTER (event_type = 'purchase') > started_at, false) AS purchased
FROM counted_events
WHERE session_id IS NOT NULL
GROUP BY user_id, session_id
HAVING started_at >= TIMESTAMP '2026-09-18'
