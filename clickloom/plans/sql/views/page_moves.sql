SELECT
    user_id,
    lag(page_url) OVER (PARTITION BY user_id, session_id ORDER BY ts, page_url) AS from_page,
    page_url AS to_page
FROM counted_events
WHERE session_id IS NOT NULL AND page_url IS NOT NULL AND ts IS NOT NULL
QUALIFY from_page <> to_page
