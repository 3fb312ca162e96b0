WITH minutes AS (
    SELECT
        window_label,
        sum(amount) FILTER (minute_family = 'event_counts')::BIGINT AS throughput,
        nullif(count(*) FILTER (minute_family = 'event_counts'), 0) AS type_count,
        max(amount) FILTER (minute_family = 'unique_users') AS unique_users,
        sum(if(counter_field = 'total', amount, 0)) FILTER (minute_family = 'error_rate')::BIGINT AS total,
        sum(if(counter_field = 'errors', amount, 0)) FILTER (minute_family = 'error_rate')::BIGINT AS errors
    FROM live_entries WHERE minute_family IS NOT NULL GROUP BY window_label
)
SELECT
    window_label,
    row_number() OVER (ORDER BY window_label) AS seq_no,
    throughput,
    type_count,
    unique_users,
    total,
    errors,
    CASE WHEN total = 0 THEN 0 ELSE (errors * 20000 + total) // (2 * total) / 10000 END AS rate
FROM minutes
