WITH records AS (
    SELECT
        date_trunc('minute', timezone('UTC', appended_at)) AS appended_in,
        date_trunc('minute', timezone('UTC', processed_at)) AS processed_in,
        count(*) AS n
    FROM topic_records LEFT JOIN micro_batches USING (batch_id)
    WHERE starts_with(topic, 'events.')
    GROUP BY ALL
)
SELECT
    minute,
    sum(if(appended_in = minute, n, 0))::BIGINT AS appended,
    sum(if(processed_in = minute, n, 0))::BIGINT AS processed,
    sum(if(appended_in <= minute, n, 0) - if(processed_in <= minute, n, 0))::BIGINT AS waiting
FROM (SELECT appended_in AS minute FROM records UNION SELECT processed_in FROM records), records
WHERE minute IS NOT NULL
GROUP BY minute
