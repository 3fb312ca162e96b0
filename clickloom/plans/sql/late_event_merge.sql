SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY first_write)::INT AS life_no,
    first_write,
    max(processed_at) + INTERVAL 1 HOUR AS expires_at,
    count(*) AS total,
    count(*) FILTER (event_type = 'error') AS errors,
    count(*) FILTER (processed_at > first_write) AS merged_later
FROM minute_lives
GROUP BY window_start, first_write
