SELECT
    r.request_id,
    r.endpoint,
    CASE
        WHEN NOT coalesce(
            bool_and(e.is_valid), r.endpoint = '/events/batch' AND regexp_full_match(r.body, '\s*\[\s*\]\s*'), false
        ) THEN 'invalid'
        WHEN NOT bool_and(regexp_full_match(e.topic, '[A-Za-z0-9._-]{1,249}')) THEN 'bad_topic'
        ELSE 'sent'
    END AS status,
    min(e.topic) AS first_topic,
    count(e.element_no) AS elements
FROM ingest_requests r LEFT JOIN request_elements e USING (request_id)
GROUP BY r.request_id, r.endpoint, r.body
