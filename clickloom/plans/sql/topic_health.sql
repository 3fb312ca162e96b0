SELECT
    topic,
    starts_with(topic, 'events.') AS subscribed,
    count(*) AS records,
    count(*) FILTER (NOT is_valid) AS invalid,
    count(*) FILTER (is_valid AND topic <> 'events.' || event_type) AS misrouted,
    count(*) FILTER (is_valid AND ts IS NULL) AS untimed,
    count(*) FILTER (processed_at IS NULL) AS pending,
    max(epoch_us(processed_at) - epoch_us(appended_at)) / 1000000 AS max_lag_seconds
FROM decoded_records LEFT JOIN micro_batches USING (batch_id)
GROUP BY topic
