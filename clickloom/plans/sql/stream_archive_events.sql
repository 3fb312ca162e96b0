SELECT
    user_id,
    event_type,
    timestamp_text,
    session_id,
    page_url,
    device,
    ip_address,
    metadata,
    ts,
    ts::DATE AS event_date
FROM consumed_events
