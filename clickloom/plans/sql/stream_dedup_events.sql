SELECT DISTINCT user_id, event_type, timestamp_text, session_id, page_url, device
FROM consumed_events
