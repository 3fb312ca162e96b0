WITH hours AS (
    SELECT DISTINCT date_trunc('hour', processed_at) + to_hours(unnest([0, 1])) AS as_of FROM written_events
), writes AS (
    SELECT window_start, event_type, processed_at, count(*) AS added
    FROM written_events WHERE ts IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT window_start, event_type, processed_at FROM writes w WHERE NOT EXISTS (
        SELECT 1 FROM writes p
        WHERE p.window_start = w.window_start AND p.event_type = w.event_type
            AND p.processed_at < w.processed_at AND p.processed_at > w.processed_at - INTERVAL 1 HOUR
    )
), lives AS (
    SELECT w.*, s.processed_at AS first_write
    FROM writes w ASOF JOIN starts s
        ON w.window_start = s.window_start AND w.event_type = s.event_type AND w.processed_at >= s.processed_at
)
SELECT as_of, window_start, event_type, sum(added)::BIGINT AS n, max(processed_at) + INTERVAL 1 HOUR AS expires_at
FROM hours JOIN lives ON processed_at <= as_of
GROUP BY as_of, window_start, event_type, first_write
HAVING expires_at > as_of
