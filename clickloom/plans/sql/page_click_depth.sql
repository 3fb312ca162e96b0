WITH RECURSIVE reached(page_url, depth) USING KEY (page_url) AS (
    SELECT '/', 0
    UNION ALL
    SELECT DISTINCT to_page, depth + 1
    FROM reached JOIN page_moves ON from_page = page_url
    WHERE to_page NOT IN (SELECT page_url FROM recurring.reached)
)
SELECT page_url, depth
FROM (SELECT DISTINCT page_url FROM counted_events WHERE session_id NOTNULL AND page_url NOTNULL AND ts NOTNULL)
    LEFT JOIN reached USING (page_url)
