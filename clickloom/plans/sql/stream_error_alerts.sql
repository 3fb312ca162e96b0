SELECT
    window_start,
    count(*) AS total,
    count(*) FILTER (event_type = 'error') AS errors,
    (errors * 20000 + total) // (2 * total) / 10000 AS rate
FROM consumed_events
WHERE ts IS NOT NULL
GROUP BY window_start
HAVING rate > 0.05
