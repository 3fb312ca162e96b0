SELECT
    item[1] AS dimension,
    item[2] AS name,
    count(*) AS n,
    (sum(count(*)) OVER (PARTITION BY item[1]))::BIGINT AS dimension_total
FROM counted_events, unnest([['page', page_url], ['user', user_id]]) AS items(item)
WHERE name IS NOT NULL
GROUP BY dimension, name
