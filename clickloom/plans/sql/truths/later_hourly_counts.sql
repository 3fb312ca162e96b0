SELECT event_type, date_trunc('hour', ts) AS hour_start, count(*) AS actual
FROM counted_events
WHERE event_type IN ('click', 'page_view', 'scroll', 'form_submit', 'error', 'logout', 'signup', 'purchase')
    AND ts >= TIMESTAMP '2026-09-18' AND ts < TIMESTAMP '2026-09-21'
GROUP BY ALL
