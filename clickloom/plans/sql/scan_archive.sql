SELECT *, ts::DATE AS event_date
FROM counted_events
WHERE event_type IN ('error', 'purchase') AND event_date BETWEEN DATE '2026-09-10' AND DATE '2026-09-13'
