WITH faults AS (
    SELECT request_id, endpoint, '$' AS member, CASE
        WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
        WHEN endpoint = '/events/batch' AND json_type(body) <> 'ARRAY' THEN 'not_array'
    END AS problem
    FROM ingest_requests WHERE endpoint IN ('/event', '/events/batch')
    UNION ALL
    SELECT request_id, endpoint, '$', 'not_object'
    FROM request_elements WHERE json_type(element) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT request_id, endpoint, member, CASE
        WHEN json_type(element, '$.' || member) IS NULL THEN if(required, 'missing', NULL)
        WHEN json_type(element, '$.' || member) = 'NULL' THEN if(required, 'wrong_type', NULL)
        WHEN json_type(element, '$.' || member) <> expected THEN 'wrong_type'
    END
    FROM request_elements, (VALUES
        ('user_id', true, 'VARCHAR'), ('event_type', true, 'VARCHAR'), ('timestamp', true, 'VARCHAR'),
        ('session_id', false, 'VARCHAR'), ('page_url', false, 'VARCHAR'), ('device', false, 'VARCHAR'),
        ('ip_address', false, 'VARCHAR'), ('metadata', false, 'OBJECT')
    ) AS members(member, required, expected)
    WHERE json_type(element) = 'OBJECT'
)
SELECT endpoint, member, problem, count(*) AS faults, count(DISTINCT request_id) AS requests
FROM faults
WHERE problem IS NOT NULL
GROUP BY ALL
