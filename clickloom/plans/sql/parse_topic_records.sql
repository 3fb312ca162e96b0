SELECT
    topic, partition_no, record_offset, is_valid, user_id, event_type, timestamp_text, session_id, page_url, device,
    ip_address, metadata, ts, ts::DATE AS event_date, strftime(ts, '%Y-%m-%dT%H:%M:00') AS window_label
FROM decoded_records
WHERE starts_with(topic, 'events.')
