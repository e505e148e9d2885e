-- Distinct items queued from 2026-06-01 through 2026-06-30.
SELECT DISTINCT * FROM queue_items
WHERE queued_at >= TIMESTAMP '2026-06-01 00:00:00' AND queued_at < TIMESTAMP '2026-07-01 00:00:00'
