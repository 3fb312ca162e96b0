WITH texts AS (
    SELECT *, try(decode(payload)) AS body FROM topic_records
), documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM texts
), judged AS (
    SELECT *, CASE WHEN $valid_event(document) THEN document END AS event FROM documents
), members AS (
    SELECT
        topic, partition_no, record_offset, timezone('UTC', appended_at) AS appended_at, batch_id,
        event IS NOT NULL AS is_valid,
        event ->> 'user_id' AS user_id,
        event ->> 'event_type' AS event_type,
        event ->> 'timestamp' AS timestamp_text,
        event ->> 'session_id' AS session_id,
        event ->> 'page_url' AS page_url,
        event ->> 'device' AS device,
        event ->> 'ip_address' AS ip_address,
        event ->> 'metadata' AS metadata
    FROM judged
)
SELECT *, $event_time(timestamp_text) AS ts FROM members
