WITH counts AS (
    SELECT user_id, item[1] AS facet, item[2] AS name, count(*) AS n, total_events
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS total_events FROM counted_events),
        unnest([['events', event_type], ['devices', device], ['pages', page_url]]) AS items(item)
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT
    user_id,
    facet,
    name,
    n,
    row_number() OVER (PARTITION BY user_id, facet ORDER BY n DESC, name)::INT AS rank_no,
    total_events
FROM counts
QUALIFY facet <> 'pages' OR rank_no <= 20
