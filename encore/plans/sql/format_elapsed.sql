-- Played items' actual length rounded to seconds, with the dashboard label.
WITH qi AS (SELECT DISTINCT * FROM queue_items),
e AS (SELECT queue_item_id,
             CAST(floor(coalesce((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0, 0) + 0.5) AS BIGINT) AS s
      FROM qi WHERE status = 'Played')
SELECT queue_item_id, s AS elapsed_seconds,
       CASE WHEN s >= 3600 THEN printf('%dh %dm', CAST(floor(s / 3600) AS BIGINT), CAST(floor((s % 3600) / 60) AS BIGINT))
            ELSE printf('%dm %ds', CAST(floor((s % 3600) / 60) AS BIGINT), s % 60) END AS label
FROM e
