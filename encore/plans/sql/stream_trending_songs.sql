-- The ten songs queued most in each window of 24 hours that ends at a full hour.
WITH q AS (SELECT DISTINCT * FROM queue_items),
w AS (SELECT date_trunc('hour', queued_at) + INTERVAL 1 HOUR * k AS window_end, song_id FROM q, range(1, 25) r(k)),
c AS (SELECT window_end, song_id, count(*) AS queue_count FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY queue_count DESC, song_id) AS rank FROM c)
SELECT window_end, song_id, CAST(rank AS INTEGER) AS rank, queue_count FROM r WHERE rank <= 10
