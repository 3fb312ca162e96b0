WITH timed AS (
    SELECT *, date_trunc('minute', ts) AS window_start FROM counted_events WHERE ts IS NOT NULL
), dangerous AS (
    SELECT
        window_start,
        count(*) AS total,
        count(*) FILTER (event_type = 'error') AS errors,
        (errors * 20000 + total) // (2 * total) / 10000 AS rate
    FROM timed GROUP BY window_start HAVING rate > 0.05
), openings AS (
    SELECT window_start AS first_minute FROM dangerous
    WHERE window_start - INTERVAL 1 MINUTE NOT IN (SELECT window_start FROM dangerous)
), runs AS (
    SELECT * FROM dangerous ASOF JOIN openings ON window_start >= first_minute
), failures AS (
    SELECT first_minute, user_id, page_url FROM timed JOIN runs USING (window_start) WHERE event_type = 'error'
)
SELECT
    first_minute, max(window_start) AS last_minute, sum(total)::BIGINT AS total, sum(errors)::BIGINT AS errors,
    max(rate) AS peak_rate,
    (SELECT count(DISTINCT user_id) FROM failures f WHERE f.first_minute = r.first_minute) AS affected_users,
    (
        SELECT page_url FROM failures f WHERE f.first_minute = r.first_minute AND page_url IS NOT NULL
        GROUP BY page_url ORDER BY count(*) DESC, page_url LIMIT 1
    ) AS worst_page
FROM runs r
GROUP BY first_minute
