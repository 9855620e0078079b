-- Messages whose previous copy (same body and state) was sent at most 10 seconds earlier.
WITH ordered AS (
  SELECT record_id, sent_at,
         lag(record_id) OVER w AS previous_record_id,
         lag(sent_at) OVER w AS previous_sent_at
  FROM run_log
  WINDOW w AS (PARTITION BY body, state ORDER BY sent_at, record_id)
)
SELECT record_id, previous_record_id, (epoch_us(sent_at) - epoch_us(previous_sent_at)) / 1000000.0 AS seconds_after
FROM ordered
WHERE previous_sent_at IS NOT NULL AND epoch_us(sent_at) - epoch_us(previous_sent_at) <= 10000000
