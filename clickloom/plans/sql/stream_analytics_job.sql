WITH timed AS (
    SELECT event_type, strftime(ts, '%Y-%m-%dT%H:%M:00') AS label FROM consumed_events WHERE ts IS NOT NULL
)
SELECT counter_key, counter_field, amount, NULL::INT AS ttl_seconds FROM consumed_counters
UNION ALL
SELECT 'event_counts:' || event_type || ':' || label, '', count(*), 3600 FROM timed GROUP BY event_type, label
UNION ALL
SELECT 'error_rate:' || label, 'total', count(*), 3600 FROM timed GROUP BY label
UNION ALL
SELECT 'error_rate:' || label, 'errors', count(*) FILTER (event_type = 'error'), 3600 FROM timed GROUP BY label
