-- Each session's Played items in play order with the gap since the previous one ended.
WITH qi AS (SELECT DISTINCT * FROM queue_items),
p AS (SELECT * FROM qi WHERE status = 'Played' AND started_at IS NOT NULL AND ended_at IS NOT NULL)
SELECT session_id, queue_item_id,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY started_at, queue_item_id) AS INTEGER) AS play_order,
       started_at, ended_at,
       (epoch_us(started_at) - epoch_us(lag(ended_at) OVER (PARTITION BY session_id ORDER BY started_at, queue_item_id)))
         / 1000000.0 AS gap_seconds
FROM p
