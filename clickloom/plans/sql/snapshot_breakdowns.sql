WITH added AS (
    SELECT date_trunc('second', processed_at) AS written_in, item[1] AS facet, item[2] AS name, count(*) AS n
    FROM written_events, unnest([['events', event_type], ['devices', device]]) AS items(item)
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_ts, facet, name, sum(n)::BIGINT AS n
FROM (SELECT DISTINCT written_in AS snapshot_ts FROM added) JOIN added ON written_in <= snapshot_ts
GROUP BY ALL
