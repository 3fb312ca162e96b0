WITH timed AS (
    SELECT *, ts::DATE AS event_date FROM counted_events WHERE ts IS NOT NULL
), peaks AS (
    SELECT event_date, date_trunc('minute', ts) AS peak_minute, count(*) AS peak_events
    FROM timed GROUP BY event_date, peak_minute
    QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, peak_minute) = 1
)
SELECT
    event_date,
    count(*) AS total,
    count(*) FILTER (event_type = 'error') AS errors,
    (errors * 20000 + total) // (2 * total) / 10000 AS rate,
    count(DISTINCT user_id) AS users, count(DISTINCT page_url) AS pages, peak_minute, peak_events,
    (SELECT count(*) FROM timed p WHERE p.event_date <= d.event_date) AS events_to_date,
    (SELECT count(DISTINCT user_id) FROM timed p WHERE p.event_date <= d.event_date) AS users_to_date
FROM timed d JOIN peaks USING (event_date)
GROUP BY d.event_date, peak_minute, peak_events
