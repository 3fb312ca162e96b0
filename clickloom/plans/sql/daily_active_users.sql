WITH active AS (
    SELECT DISTINCT user_id, ts::DATE AS event_date FROM counted_events WHERE ts IS NOT NULL
)
SELECT
    event_date,
    count(*) AS active_users,
    count(*) FILTER (event_date = first_day) AS new_users,
    (SELECT count(DISTINCT user_id) FROM active w WHERE w.event_date BETWEEN d.event_date - 6 AND d.event_date)
        AS weekly_users
FROM (SELECT *, min(event_date) OVER (PARTITION BY user_id) AS first_day FROM active) d
GROUP BY event_date
