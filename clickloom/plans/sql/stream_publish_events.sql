SELECT
    request_id,
    element_no::INT AS element_no,
    topic,
    json_object(
        'user_id', element -> 'user_id', 'event_type', element -> 'event_type', 'timestamp', element -> 'timestamp',
        'session_id', element -> 'session_id', 'page_url', element -> 'page_url', 'device', element -> 'device',
        'ip_address', element -> 'ip_address', 'metadata', element -> 'metadata'
    )::VARCHAR AS payload,
    element ->> 'user_id' AS user_id,
    element ->> 'timestamp' AS timestamp_text,
    element ->> 'page_url' AS page_url,
    element ->> 'device' AS device
FROM request_elements JOIN request_outcomes USING (request_id)
WHERE status = 'sent'
