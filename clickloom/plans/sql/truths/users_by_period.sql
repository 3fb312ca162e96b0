SELECT
    grain,
    min(date_trunc(if(grain = 'all', 'minute', grain), ts)) AS period_start,
    count(DISTINCT date_trunc('minute', ts)) AS minutes,
    count(DISTINCT user_id) AS unique_users
FROM counted_events, unnest(['hour', 'day', 'all']) AS grains(grain)
WHERE ts IS NOT NULL
GROUP BY grain, date_trunc(nullif(grain, 'all'), ts)
