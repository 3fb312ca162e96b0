SELECT page_url, item[1] AS facet, item[2] AS name, count(*) AS n, total_hits
FROM (SELECT *, count(*) OVER (PARTITION BY page_url) AS total_hits FROM counted_events WHERE page_url IS NOT NULL),
    unnest([['events', event_type], ['devices', device]]) AS items(item)
WHERE name IS NOT NULL
GROUP BY ALL
