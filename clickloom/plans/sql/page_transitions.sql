SELECT
    from_page, to_page, count(*) AS moves, count(DISTINCT user_id) AS users,
    moves / (sum(count(*)) OVER (PARTITION BY from_page))::BIGINT AS share
FROM page_moves
GROUP BY from_page, to_page
