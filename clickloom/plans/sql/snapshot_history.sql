WITH calls AS (
    SELECT
        call_id,
        epoch_us(called_at) AS called_micros,
        if(range_start <> '', $event_time(range_start), TIMESTAMP '2000-01-01') AS since,
        if(range_end <> '', $event_time(range_end), timezone('UTC', called_at)) AS up_to,
        coalesce(max_rows, 60) AS wanted
    FROM dashboard_calls WHERE endpoint = '/analytics/history'
), history AS (
    SELECT *, $event_time(sk) AS taken_at FROM stored_snapshots WHERE pk = 'snapshot'
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY taken_at DESC, sk DESC)::INT AS rank_no
    FROM calls JOIN history ON taken_at BETWEEN since AND up_to
    WHERE ttl IS NULL OR ttl::HUGEINT * 1000000 > called_micros
    QUALIFY rank_no <= wanted
)
SELECT
    call_id, rank_no, (count(*) OVER (PARTITION BY call_id))::INT AS snapshot_count,
    sk, total_events, total_unique_users, total_errors, error_rate
FROM kept
