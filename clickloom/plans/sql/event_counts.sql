SELECT event_type, count(*) AS n
FROM counted_events
GROUP BY event_type
