WITH RECURSIVE members AS (
    SELECT DISTINCT user_id, session_id FROM counted_events WHERE session_id <> ''
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM members a JOIN members b USING (session_id)
), reachable(user_id, other) AS (
    SELECT user_id, user_id FROM counted_events
    UNION
    SELECT r.user_id, l.other FROM reachable r JOIN links l ON l.one = r.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY user_id
