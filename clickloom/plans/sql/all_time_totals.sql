SELECT
    count(*) AS total_events,
    count(DISTINCT user_id) AS total_unique_users,
    count(DISTINCT page_url) AS total_unique_pages,
    coalesce((total_events * 200 + total_unique_users) // (2 * nullif(total_unique_users, 0)) / 100, 0)
        AS avg_events_per_user,
    (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM counted_events GROUP BY user_id)) AS max_events_per_user
FROM counted_events
