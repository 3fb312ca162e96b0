SELECT
    counter_key, counter_field, s.amount AS previous, coalesce(c.amount, 0) AS added,
    coalesce(s.amount, 0) + coalesce(c.amount, 0) AS amount, timezone('UTC', s.expires_at) AS expires_at
FROM stored_counters s FULL JOIN consumed_counters c USING (counter_key, counter_field)
