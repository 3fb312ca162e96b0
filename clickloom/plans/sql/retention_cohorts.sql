WITH cohorts AS (
    SELECT user_id, min(ts)::DATE AS cohort_date FROM counted_events WHERE ts IS NOT NULL GROUP BY user_id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_date) AS cohort_size FROM cohorts
)
SELECT
    cohort_date, (ts::DATE - cohort_date)::INT AS day_no, count(DISTINCT user_id) AS active_users, cohort_size,
    (active_users * 20000 + cohort_size) // (2 * cohort_size) / 10000 AS retention
FROM counted_events JOIN sized USING (user_id)
WHERE ts IS NOT NULL
GROUP BY cohort_date, day_no, cohort_size
