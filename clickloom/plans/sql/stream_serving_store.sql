WITH entries AS (
    SELECT counter_key, counter_field, sum(amount)::BIGINT AS n
    FROM (FROM stored_counters UNION ALL BY NAME FROM consumed_counters)
    GROUP BY ALL
), lookups AS (
    SELECT DISTINCT dimension, lookup_value AS entity, unnest(facets) AS facet
    FROM dashboard_calls JOIN (
        VALUES ('page', ['events', 'devices']), ('user', ['events', 'devices', 'pages']), ('device', ['events', 'pages'])
    ) AS kinds(dimension, facets) ON endpoint = '/analytics/filter/' || dimension
)
SELECT
    dimension, entity, facet, counter_field AS name, n,
    row_number() OVER (PARTITION BY dimension, entity, facet ORDER BY n DESC, counter_field)::INT AS rank_no,
    sum(if(facet = 'events', n, 0)) OVER (PARTITION BY dimension, entity)::BIGINT AS total
FROM lookups JOIN entries ON counter_key = dimension || '_' || facet || ':' || entity
QUALIFY facet <> 'pages' OR rank_no <= 20
