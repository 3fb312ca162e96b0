SELECT request_id, status, CASE WHEN status = 'sent' THEN first_topic END AS topic
FROM request_outcomes
WHERE endpoint = '/event'
