WITH referred AS (
    SELECT *, CASE WHEN json_valid(metadata) THEN
        CASE WHEN json_type(metadata, '$.referrer') = 'VARCHAR' THEN metadata ->> '$.referrer' END
    END AS referrer
    FROM counted_events WHERE session_id IS NOT NULL AND ts IS NOT NULL
), credited AS (
    SELECT
        user_id,
        first(referrer ORDER BY ts, referrer) FILTER (referrer IS NOT NULL) AS referrer,
        bool_or(event_type = 'signup') AS signed_up,
        bool_or(event_type = 'purchase') AS purchased
    FROM referred GROUP BY user_id, session_id
)
SELECT
    referrer, count(*) AS visits, count(DISTINCT user_id) AS users, count(*) FILTER (signed_up) AS signup_visits,
    count(*) FILTER (purchased) AS purchase_visits,
    (purchase_visits * 20000 + visits) // (2 * visits) / 10000 AS purchase_rate
FROM credited
GROUP BY referrer
