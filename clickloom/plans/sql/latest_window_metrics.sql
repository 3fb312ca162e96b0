WITH calls AS (
    SELECT call_id, timezone('UTC', called_at) AS called_at FROM dashboard_calls WHERE endpoint = '/analytics/summary'
), alive AS (
    SELECT
        call_id, window_start, count(*) AS total, count(*) FILTER (event_type = 'error') AS errors,
        count(DISTINCT user_id) AS users
    FROM calls JOIN minute_lives ON processed_at <= called_at
    GROUP BY call_id, called_at, window_start, first_write
    HAVING max(processed_at) + INTERVAL 1 HOUR > called_at
)
SELECT
    call_id,
    count(window_start) AS alive_minutes,
    coalesce(sum(errors), 0)::BIGINT AS total_errors,
    max(window_start) AS latest_minute,
    coalesce(arg_max(users, window_start), 0) AS latest_unique_users,
    coalesce(arg_max((errors * 20000 + total) // (2 * total) / 10000, window_start), 0) AS latest_error_rate
FROM calls LEFT JOIN alive USING (call_id)
GROUP BY call_id
