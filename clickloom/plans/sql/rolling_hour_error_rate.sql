WITH minutes AS (
    SELECT date_trunc('minute', ts) AS window_start, count(*) AS n, count(*) FILTER (event_type = 'error') AS failed
    FROM counted_events WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT
    m.window_start, sum(p.n)::BIGINT AS total, sum(p.failed)::BIGINT AS errors, count(*)::INT AS active_minutes,
    (errors * 20000 + total) // (2 * total) / 10000 AS rate
FROM minutes m JOIN minutes p ON p.window_start BETWEEN m.window_start - INTERVAL 59 MINUTE AND m.window_start
GROUP BY m.window_start
