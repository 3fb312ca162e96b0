SELECT entry[1] AS counter_key, entry[2] AS counter_field, count(*) AS amount
FROM counted_events, unnest([
    ['event_type_counts', event_type], ['events_per_user', user_id], ['top_pages', page_url], ['device_counts', device],
    ['page_events:' || page_url, event_type], ['page_devices:' || page_url, device],
    ['user_events:' || user_id, event_type], ['user_devices:' || user_id, device], ['user_pages:' || user_id, page_url],
    ['device_events:' || device, event_type], ['device_pages:' || device, page_url]
]) AS entries(entry)
WHERE entry[1] IS NOT NULL AND entry[2] IS NOT NULL
GROUP BY ALL
