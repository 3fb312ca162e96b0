WITH counts AS (
    SELECT device, item[1] AS facet, item[2] AS name, count(*) AS n, total_events
    FROM (SELECT *, count(*) OVER (PARTITION BY device) AS total_events FROM counted_events WHERE device IS NOT NULL),
        unnest([['events', event_type], ['pages', page_url]]) AS items(item)
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT
    device,
    facet,
    name,
    n,
    row_number() OVER (PARTITION BY device, facet ORDER BY n DESC, name)::INT AS rank_no,
    total_events
FROM counts
QUALIFY facet <> 'pages' OR rank_no <= 20
