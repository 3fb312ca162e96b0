SELECT 'type' AS grouping_name, event_type, NULL AS user_id, NULL AS page_url, NULL AS device, count(*) AS n
FROM counted_events GROUP BY ALL
UNION ALL SELECT 'user', NULL, user_id, NULL, NULL, count(*) FROM counted_events GROUP BY ALL
UNION ALL SELECT 'page', NULL, NULL, page_url, NULL, count(*) FROM counted_events WHERE page_url NOTNULL GROUP BY ALL
UNION ALL SELECT 'device', NULL, NULL, NULL, device, count(*) FROM counted_events WHERE device NOTNULL GROUP BY ALL
UNION ALL SELECT 'page_type', event_type, NULL, page_url, NULL, count(*)
FROM counted_events WHERE page_url NOTNULL GROUP BY ALL
UNION ALL SELECT 'page_device', NULL, NULL, page_url, device, count(*)
FROM counted_events WHERE page_url NOTNULL AND device NOTNULL GROUP BY ALL
UNION ALL SELECT 'user_type', event_type, user_id, NULL, NULL, count(*) FROM counted_events GROUP BY ALL
UNION ALL SELECT 'user_device', NULL, user_id, NULL, device, count(*)
FROM counted_events WHERE device NOTNULL GROUP BY ALL
UNION ALL SELECT 'user_page', NULL, user_id, page_url, NULL, count(*)
FROM counted_events WHERE page_url NOTNULL GROUP BY ALL
UNION ALL SELECT 'device_type', event_type, NULL, NULL, device, count(*)
FROM counted_events WHERE device NOTNULL GROUP BY ALL
