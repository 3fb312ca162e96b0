SELECT date_trunc('hour', appended_at) AS hour_start, epoch_us(appended_at) - epoch_us(ts) AS delay_micros
FROM consumed_events
WHERE ts IS NOT NULL
