WITH visits AS (
    SELECT
        min(ts)::DATE AS visit_date,
        min(ts) FILTER (event_type = 'page_view') AS viewed_at,
        list(ts) FILTER (event_type = 'click') AS clicks,
        list(ts) FILTER (event_type = 'form_submit') AS submissions,
        list(ts) FILTER (event_type = 'purchase') AS purchases
    FROM counted_events WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, session_id
), second_step AS (
    SELECT *, list_min([t FOR t IN clicks IF t > viewed_at]) AS clicked_at FROM visits
), third_step AS (
    SELECT *, list_min([t FOR t IN submissions IF t > clicked_at]) AS submitted_at FROM second_step
), fourth_step AS (
    SELECT *, list_min([t FOR t IN purchases IF t > submitted_at]) AS purchased_at FROM third_step
)
SELECT
    visit_date, count(*) AS visits, count(viewed_at) AS viewed, count(clicked_at) AS clicked,
    count(submitted_at) AS submitted, count(purchased_at) AS purchased
FROM fourth_step
GROUP BY visit_date
