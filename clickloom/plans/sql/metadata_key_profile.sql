WITH objects AS (
    SELECT event_type, CASE WHEN json_valid(metadata) THEN metadata END AS document FROM counted_events
), members AS (
    SELECT event_type, unnest(json_keys(document)) AS member, unnest(json_type(document, '$.*')) AS kind
    FROM objects WHERE json_type(document) = 'OBJECT'
)
SELECT
    event_type,
    member,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS n
FROM members
GROUP BY ALL
