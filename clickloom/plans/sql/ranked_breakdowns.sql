WITH counts AS (
    SELECT owner[1] AS scope, owner[2] AS entity, item[1] AS facet, item[2] AS name, count(*) AS n
    FROM counted_events,
        unnest([['all', ''], ['page', page_url], ['user', user_id], ['device', device]]) AS owners(owner),
        unnest([['events', event_type], ['devices', device]]) AS items(item)
    WHERE entity IS NOT NULL AND name IS NOT NULL AND NOT (scope = 'device' AND facet = 'devices')
    GROUP BY ALL
)
SELECT *, row_number() OVER breakdown::INT AS rank_no, (100 * n) / max(n) OVER breakdown AS pct_of_max
FROM counts
WINDOW breakdown AS (PARTITION BY scope, entity, facet ORDER BY n DESC, name)
