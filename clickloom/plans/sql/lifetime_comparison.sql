WITH marked AS (
    SELECT *, coalesce(processed_at >= lag(processed_at) OVER history + to_seconds(lifetime), true) AS starts
    FROM written_events, unnest([300, 900, 3600, 10800, 86400]) AS choices(lifetime)
    WHERE ts IS NOT NULL
    WINDOW history AS (PARTITION BY lifetime, window_start ORDER BY processed_at)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY lifetime, window_start ORDER BY processed_at) AS life_no FROM marked
), lives AS (
    SELECT
        lifetime,
        life_no,
        count(*) AS n,
        epoch_us(max(processed_at)) - epoch_us(min(processed_at)) + lifetime * 1000000::BIGINT AS micros
    FROM numbered GROUP BY lifetime, window_start, life_no
)
SELECT
    lifetime,
    count(*) FILTER (life_no > 1) AS restarts,
    sum(if(life_no > 1, n, 0))::BIGINT AS events_after_restart,
    ((sum(micros) + 18000000) // 36000000)::BIGINT / 100 AS key_hours
FROM lives
GROUP BY lifetime
