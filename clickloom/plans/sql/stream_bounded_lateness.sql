SELECT
    window_start,
    count(*) FILTER (NOT late) AS counted,
    count(*) FILTER (NOT late AND event_type = 'error') AS errors,
    count(*) FILTER (late) AS too_late
FROM (SELECT *, appended_at > ts + INTERVAL 1 HOUR AS late FROM consumed_events WHERE ts IS NOT NULL)
GROUP BY window_start
