SELECT *, right(counter_key, 19) AS window_label, CASE
    WHEN regexp_full_match(counter_key, '(?s)event_counts:.*:\d{4}-\d\d-\d\dT\d\d:\d\d:00') AND counter_field = ''
        THEN 'event_counts'
    WHEN regexp_full_match(counter_key, 'error_rate:\d{4}-\d\d-\d\dT\d\d:\d\d:00')
        AND counter_field IN ('total', 'errors')
        THEN 'error_rate'
    WHEN regexp_full_match(counter_key, 'unique_users:\d{4}-\d\d-\d\dT\d\d:\d\d:00') AND counter_field = ''
        THEN 'unique_users'
END AS minute_family
FROM stored_counters
WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-09-21 19:00:00+00'
