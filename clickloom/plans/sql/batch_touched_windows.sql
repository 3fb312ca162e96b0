WITH changes AS (
    SELECT
        batch_id, processed_at, window_start, count(*) AS added, count(*) FILTER (event_type = 'error') AS added_errors,
        count(DISTINCT user_id) AS batch_users
    FROM written_events WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT
    c.batch_id, c.window_start, c.added, c.added_errors, c.batch_users,
    sum(p.added)::BIGINT AS total,
    sum(p.added_errors)::BIGINT AS errors,
    (errors * 20000 + total) // (2 * total) / 10000 AS rate
FROM changes c JOIN changes p
    ON p.window_start = c.window_start AND (p.processed_at, p.batch_id) <= (c.processed_at, c.batch_id)
GROUP BY c.batch_id, c.window_start, c.added, c.added_errors, c.batch_users
