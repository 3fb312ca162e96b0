SELECT *, date_trunc('minute', ts) AS window_start
FROM decoded_records
WHERE is_valid AND starts_with(topic, 'events.')
