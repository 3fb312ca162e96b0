WITH entries AS (
    SELECT counter_key, counter_field AS name, amount, minute_family FROM live_entries
), latest AS (
    SELECT
        coalesce(sum(amount) FILTER (name = 'errors'), 0)::BIGINT AS errors,
        nullif(sum(amount) FILTER (name = 'total'), 0)::BIGINT AS total
    FROM entries WHERE counter_key = (SELECT max(counter_key) FROM entries WHERE minute_family = 'error_rate')
), totals(name, figure) AS (
    SELECT 'total_events', sum(amount)::DOUBLE FROM entries WHERE counter_key = 'event_type_counts'
    UNION ALL SELECT 'total_unique_users', count(*) FROM entries WHERE counter_key = 'events_per_user'
    UNION ALL SELECT 'total_unique_pages', count(*) FROM entries WHERE counter_key = 'top_pages'
    UNION ALL SELECT 'avg_events_per_user', ((sum(amount) * 200 + count(*)) // (2 * nullif(count(*), 0)))::BIGINT / 100
    FROM entries WHERE counter_key = 'events_per_user'
    UNION ALL SELECT 'max_events_per_user', max(amount) FROM entries WHERE counter_key = 'events_per_user'
    UNION ALL SELECT 'total_errors', sum(amount) FROM entries WHERE minute_family = 'error_rate' AND name = 'errors'
    UNION ALL SELECT 'latest_error_rate', (errors * 20000 + total) // (2 * total) / 10000 FROM latest
    UNION ALL SELECT 'latest_unique_users',
    arg_max(amount, counter_key) FROM entries WHERE minute_family = 'unique_users'
)
SELECT 'totals' AS section, name, NULL::INT AS rank_no, coalesce(figure, 0)::DOUBLE AS figure FROM totals
UNION ALL SELECT 'event_breakdown', name, NULL, amount FROM entries WHERE counter_key = 'event_type_counts'
UNION ALL SELECT 'device_counts', name, NULL, amount FROM entries WHERE counter_key = 'device_counts'
UNION ALL SELECT 'device_percentages', name, NULL,
    coalesce(((amount * 2000 + sum(amount) OVER ()) // (2 * nullif(sum(amount) OVER (), 0)))::BIGINT / 10, 0)
FROM entries WHERE counter_key = 'device_counts'
UNION ALL SELECT 'top_pages', name, row_number() OVER (ORDER BY amount DESC, name DESC)::INT AS place, amount
FROM entries WHERE counter_key = 'top_pages' QUALIFY place <= 5
UNION ALL SELECT 'top_users', name, row_number() OVER (ORDER BY amount DESC, name)::INT AS place, amount
FROM entries WHERE counter_key = 'events_per_user' QUALIFY place <= 5
