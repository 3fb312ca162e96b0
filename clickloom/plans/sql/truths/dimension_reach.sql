SELECT item[1] AS dimension, item[2] AS name, count(*) AS n, count(DISTINCT user_id) AS unique_users
FROM counted_events, unnest([['page', page_url], ['device', device], ['type', event_type]]) AS items(item)
WHERE name IS NOT NULL
GROUP BY ALL
