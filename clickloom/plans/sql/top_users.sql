SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank_no, user_id, count(*) AS total
FROM counted_events
GROUP BY user_id
QUALIFY rank_no <= 20
