SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, event_type, count(*) AS n
FROM consumed_events
WHERE ts IS NOT NULL
GROUP BY ALL
