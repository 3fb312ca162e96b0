SELECT
    window_start,
    count(*) AS total,
    count(*) FILTER (event_type = 'error') AS errors,
    max(processed_at) + INTERVAL 1 HOUR AS expires_at
FROM minute_lives
GROUP BY window_start, first_write
HAVING expires_at > (SELECT timezone('UTC', max(processed_at)) FROM micro_batches)
