SELECT 'page' AS dimension, page_url AS name, row_number() OVER (ORDER BY count(*) DESC, page_url DESC) AS rank_no
FROM counted_events WHERE page_url IS NOT NULL GROUP BY page_url
UNION ALL
SELECT 'user', user_id, row_number() OVER (ORDER BY user_id) FROM counted_events GROUP BY user_id
UNION ALL
SELECT 'device', device, row_number() OVER (ORDER BY device)
FROM counted_events WHERE device IS NOT NULL GROUP BY device
