WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM counted_events WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM marked
), sessions AS (
    SELECT date_trunc('minute', min(ts)) AS first_minute, date_trunc('minute', max(ts)) AS last_minute
    FROM numbered GROUP BY user_id, session_no
)
SELECT
    window_start,
    count(*) FILTER (first_minute = window_start) AS started,
    count(*) FILTER (last_minute = window_start) AS ended,
    count(*) AS online
FROM (SELECT first_minute AS window_start FROM sessions UNION SELECT last_minute FROM sessions)
    JOIN sessions ON window_start BETWEEN first_minute AND last_minute
GROUP BY window_start
