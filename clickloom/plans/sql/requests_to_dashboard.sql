WITH sent AS (
    SELECT
        element ->> 'user_id' AS user_id, element ->> 'event_type' AS event_type,
        element ->> 'page_url' AS page_url, element ->> 'timestamp' AS timestamp_text
    FROM request_elements JOIN request_outcomes USING (request_id)
    WHERE status = 'sent'
), minutes AS (
    SELECT
        date_trunc('minute', $event_time(timestamp_text)) AS window_start,
        count(*) AS total,
        count(*) FILTER (event_type = 'error') AS errors
    FROM sent GROUP BY ALL HAVING window_start IS NOT NULL
)
SELECT
    count(*) AS total_events,
    count(DISTINCT user_id) AS total_unique_users,
    count(DISTINCT page_url) AS total_unique_pages,
    coalesce((total_events * 200 + total_unique_users) // (2 * nullif(total_unique_users, 0)) / 100, 0)
        AS avg_events_per_user,
    (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM sent GROUP BY user_id)) AS max_events_per_user,
    (SELECT coalesce(sum(errors), 0)::BIGINT FROM minutes) AS total_errors,
    (SELECT max(window_start) FROM minutes) AS latest_minute,
    (SELECT coalesce(arg_max((errors * 20000 + total) // (2 * total) / 10000, window_start), 0) FROM minutes)
        AS latest_error_rate
FROM sent
