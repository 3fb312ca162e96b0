WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM consumed_events WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM marked
)
SELECT
    user_id,
    min(ts) AS session_start,
    max(ts) AS session_end,
    count(*) AS n,
    count(*) FILTER (event_type = 'error') AS errors
FROM numbered
GROUP BY user_id, session_no
