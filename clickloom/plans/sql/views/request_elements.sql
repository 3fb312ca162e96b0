WITH documents AS (
    SELECT request_id, endpoint, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM ingest_requests
), candidates AS (
    SELECT *, CASE
        WHEN endpoint = '/event' AND document IS NOT NULL THEN [document]
        WHEN endpoint = '/events/batch' AND json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
    END AS elements
    FROM documents
), unpacked AS (
    SELECT request_id, endpoint, generate_subscripts(elements, 1) - 1 AS element_no, unnest(elements) AS element
    FROM candidates
)
SELECT *, $valid_event(element) AS is_valid, 'events.' || (element ->> 'event_type') AS topic FROM unpacked
