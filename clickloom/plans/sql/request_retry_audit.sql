WITH posts AS (
    SELECT *, lag(received_at) OVER (PARTITION BY endpoint, body ORDER BY received_at) AS previous_at
    FROM ingest_requests WHERE body IS NOT NULL
)
SELECT
    endpoint,
    date_trunc('hour', timezone('UTC', received_at)) AS hour_start,
    count(*) AS requests,
    count(*) FILTER (received_at <= previous_at + INTERVAL 2 HOUR) AS retries,
    (retries * 20000 + requests) // (2 * requests) / 10000 AS retry_rate
FROM posts
GROUP BY endpoint, hour_start
