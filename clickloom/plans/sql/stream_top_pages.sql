SELECT row_number() OVER (ORDER BY count(*) DESC, page_url DESC)::INT AS rank_no, page_url, count(*) AS hits
FROM consumed_events
WHERE page_url IS NOT NULL
GROUP BY page_url
QUALIFY rank_no <= 10
