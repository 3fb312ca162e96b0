WITH lookups AS (
    SELECT
        call_id,
        split_part(endpoint, '/', 4) AS dimension,
        lookup_value,
        unnest(['events', 'devices', 'pages']) AS facet
    FROM dashboard_calls
    WHERE endpoint IN ('/analytics/filter/page', '/analytics/filter/user', '/analytics/filter/device')
), entries AS (
    SELECT * FROM lookups LEFT JOIN stored_counters ON counter_key = dimension || '_' || facet || ':' || lookup_value
    WHERE facet <> dimension || 's'
)
SELECT
    call_id,
    dimension,
    CASE WHEN lookup_value IS NULL THEN 'invalid' WHEN count(amount) = 0 THEN 'not_found' ELSE 'found' END AS status,
    if(status = 'found', coalesce(sum(amount) FILTER (facet = 'events'), 0)::BIGINT, NULL) AS total,
    if(status = 'found', count(amount) FILTER (facet = 'events'), NULL) AS type_count,
    if(status = 'found', count(amount) FILTER (facet = 'devices'), NULL) AS device_count,
    if(status = 'found', least(count(amount) FILTER (facet = 'pages'), 20), NULL) AS page_count,
    first(counter_field ORDER BY amount DESC, counter_field) FILTER (facet = 'pages') AS top_page
FROM entries
GROUP BY call_id, dimension, lookup_value
