-- Each timed event with the start of the life that it falls in: the last write with none in the hour before it.
WITH writes AS (
    SELECT DISTINCT window_start, processed_at FROM written_events WHERE ts IS NOT NULL
), starts AS (
    SELECT * FROM writes w WHERE NOT EXISTS (
        SELECT 1 FROM writes p
        WHERE p.window_start = w.window_start
            AND p.processed_at < w.processed_at AND p.processed_at > w.processed_at - INTERVAL 1 HOUR
    )
)
SELECT e.*, s.processed_at AS first_write
FROM written_events e ASOF JOIN starts s ON e.window_start = s.window_start AND e.processed_at >= s.processed_at
