WITH seconds AS (
    SELECT date_trunc('second', processed_at) AS snapshot_ts, max(processed_at) AS last_write
    FROM written_events GROUP BY ALL
), totals AS (
    SELECT snapshot_ts, count(*) AS total_events, count(DISTINCT user_id) AS total_unique_users
    FROM seconds JOIN written_events ON processed_at <= last_write GROUP BY ALL
), alive AS (
    SELECT snapshot_ts, window_start, count(*) AS total, count(*) FILTER (event_type = 'error') AS errors
    FROM seconds JOIN minute_lives ON processed_at <= last_write
    GROUP BY snapshot_ts, last_write, window_start, first_write
    HAVING max(processed_at) + INTERVAL 1 HOUR > last_write
)
SELECT
    snapshot_ts,
    total_events,
    total_unique_users,
    coalesce(sum(errors), 0)::BIGINT AS total_errors,
    coalesce(arg_max((errors * 20000 + total) // (2 * total) / 10000, window_start), 0) AS error_rate,
    epoch(snapshot_ts)::BIGINT + 604800 AS ttl
FROM totals LEFT JOIN alive USING (snapshot_ts)
GROUP BY snapshot_ts, total_events, total_unique_users
