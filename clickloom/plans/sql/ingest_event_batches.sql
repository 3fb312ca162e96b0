SELECT request_id, status, CASE WHEN status = 'sent' THEN elements ELSE 0 END AS event_count
FROM request_outcomes
WHERE endpoint = '/events/batch'
