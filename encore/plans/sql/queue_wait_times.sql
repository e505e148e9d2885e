-- Per session: items that started, mean and largest wait from queuing to start.
WITH qi AS (SELECT DISTINCT * FROM queue_items)
SELECT session_id, count(*) AS started_items,
       avg(epoch_us(started_at) - epoch_us(queued_at)) / 1000000.0 AS avg_wait_seconds,
       max(epoch_us(started_at) - epoch_us(queued_at)) / 1000000.0 AS max_wait_seconds
FROM qi WHERE queued_at IS NOT NULL AND started_at IS NOT NULL GROUP BY session_id
