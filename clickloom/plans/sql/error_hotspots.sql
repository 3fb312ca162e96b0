SELECT
    page_url,
    device,
    count(*) AS total,
    count(*) FILTER (event_type = 'error') AS errors,
    count(DISTINCT user_id) FILTER (event_type = 'error') AS affected_users,
    (errors * 20000 + total) // (2 * total) / 10000 AS rate,
    CASE WHEN rate > 0.05 THEN 'danger' WHEN rate > 0 THEN 'warning' ELSE 'success' END AS severity
FROM counted_events
WHERE page_url IS NOT NULL AND device IS NOT NULL
GROUP BY page_url, device
