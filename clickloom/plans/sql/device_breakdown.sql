SELECT device, n, ((n * 2000 + sum(n) OVER ()) // (2 * sum(n) OVER ()))::BIGINT / 10 AS pct
FROM (SELECT device, count(*) AS n FROM counted_events WHERE device IS NOT NULL GROUP BY device)
