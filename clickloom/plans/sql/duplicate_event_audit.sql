SELECT
    event_type,
    ts::DATE AS event_date,
    sum(copies)::BIGINT AS n,
    count(*) AS distinct_events,
    max(copies) AS most_copies,
    ((n - distinct_events) * 20000 + n) // (2 * n) / 10000 AS surplus_rate
FROM (SELECT *, count(*) AS copies FROM counted_events GROUP BY ALL)
GROUP BY event_type, event_date
