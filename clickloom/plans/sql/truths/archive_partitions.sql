SELECT
    event_type,
    ts::DATE AS event_date,
    count(*) AS n,
    count(DISTINCT user_id) AS users,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM (FROM counted_events UNION ALL BY NAME FROM consumed_events)
GROUP BY ALL
