WITH marked AS (
    SELECT *, user_id NOT IN (
        SELECT lookup_value FROM dashboard_calls WHERE endpoint = '/analytics/filter/user' AND lookup_value IS NOT NULL
    ) AS stays
    FROM counted_events
), places AS (
    SELECT 'archive' AS store, [event_type, coalesce(strftime(ts, '%Y-%m-%d'), '')] AS entry, stays FROM marked
    UNION ALL
    SELECT 'counters', unnest([
        ['event_type_counts', event_type], ['events_per_user', user_id], ['top_pages', page_url],
        ['device_counts', device], ['page_events:' || page_url, event_type], ['page_devices:' || page_url, device],
        ['user_events:' || user_id, event_type], ['user_devices:' || user_id, device],
        ['user_pages:' || user_id, page_url], ['device_events:' || device, event_type],
        ['device_pages:' || device, page_url]
    ]), stays
    FROM marked
)
SELECT
    store, entry[1] AS entry_key, entry[2] AS entry_field,
    count(*) AS previous, nullif(count(*) FILTER (stays), 0) AS remaining
FROM places
WHERE entry[1] IS NOT NULL AND entry[2] IS NOT NULL
GROUP BY ALL
