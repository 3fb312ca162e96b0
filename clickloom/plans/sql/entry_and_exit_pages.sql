WITH visits AS (
    SELECT list(page_url ORDER BY ts, page_url) AS path, count(DISTINCT page_url) AS page_count
    FROM counted_events
    WHERE session_id IS NOT NULL AND page_url IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, session_id
)
SELECT
    page_url,
    count(*) FILTER (page_url = path[1]) AS entries,
    count(*) FILTER (page_url = path[-1]) AS exits,
    count(*) FILTER (page_count = 1) AS bounces,
    coalesce((bounces * 20000 + entries) // (2 * nullif(entries, 0)) / 10000, 0) AS bounce_rate
FROM visits, unnest(list_distinct([path[1], path[-1]])) AS ends(page_url)
GROUP BY page_url
