WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM counted_events WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts))::BIGINT AS session_no FROM marked
)
SELECT
    user_id, session_no, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n,
    count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT page_url) AS pages
FROM numbered
GROUP BY user_id, session_no
