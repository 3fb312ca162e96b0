SELECT
    topic,
    partition_no,
    lag(record_offset) OVER in_order + 1 AS first_missing,
    record_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing,
    timezone('UTC', lag(appended_at) OVER in_order) AS before_at,
    timezone('UTC', appended_at) AS after_at
FROM topic_records
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY record_offset)
QUALIFY missing > 0
