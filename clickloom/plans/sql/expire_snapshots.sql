SELECT pk, sk, total_events, ttl, ttl - epoch(TIMESTAMP '2026-09-22 03:00:00')::BIGINT AS seconds_left
FROM stored_snapshots
WHERE ttl IS NULL OR seconds_left > 0
