WITH counts AS (
    SELECT date_trunc('minute', ts) AS window_start, event_type, count(*) AS n
    FROM counted_events WHERE ts IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT *, (sum(n) OVER (PARTITION BY window_start))::BIGINT AS total FROM counts
)
SELECT
    strftime(window_start, '%Y-%m-%dT%H:%M:00') AS window_label,
    event_type,
    strftime(window_start, '%H:%M') AS short_label,
    dense_rank() OVER (ORDER BY window_start) AS seq_no,
    n,
    total,
    (100 * total) / max(total) OVER () AS pct_of_peak
FROM totals
