SELECT e.*, timezone('UTC', b.processed_at) AS processed_at
FROM consumed_events e JOIN micro_batches b USING (batch_id)
