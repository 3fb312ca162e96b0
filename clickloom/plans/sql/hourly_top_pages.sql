WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY hits DESC, page_url DESC) AS place
    FROM (
        SELECT date_trunc('hour', ts) AS hour_start, page_url, count(*) AS hits
        FROM counted_events WHERE ts IS NOT NULL AND page_url IS NOT NULL GROUP BY ALL
    )
)
SELECT
    r.hour_start,
    r.place::INT AS rank_no,
    r.page_url,
    r.hits,
    coalesce(p.hits, 0) AS previous_hits,
    p.place AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.page_url = r.page_url AND p.hour_start = r.hour_start - INTERVAL 1 HOUR
WHERE r.place <= 10
