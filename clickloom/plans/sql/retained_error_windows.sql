WITH hours AS (
    SELECT DISTINCT date_trunc('hour', processed_at) + to_hours(unnest([0, 1])) AS as_of FROM written_events
)
SELECT
    as_of, window_start, count(*) AS total, count(*) FILTER (event_type = 'error') AS errors,
    (errors * 20000 + total) // (2 * total) / 10000 AS rate, max(processed_at) + INTERVAL 1 HOUR AS expires_at
FROM hours JOIN minute_lives ON processed_at <= as_of
GROUP BY as_of, window_start, first_write
HAVING expires_at > as_of
