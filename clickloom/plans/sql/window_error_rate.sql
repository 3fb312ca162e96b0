SELECT
    date_trunc('minute', ts) AS window_start,
    count(*) AS total,
    count(*) FILTER (event_type = 'error') AS errors,
    (errors * 20000 + total) // (2 * total) / 10000 AS rate,
    CASE WHEN rate > 0.05 THEN 'danger' WHEN rate > 0 THEN 'warning' ELSE 'success' END AS severity
FROM counted_events
WHERE ts IS NOT NULL
GROUP BY window_start
