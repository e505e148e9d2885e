-- Per song with Played or Skipped items: played, skipped and the skip fraction.
WITH qi AS (SELECT DISTINCT * FROM queue_items),
c AS (SELECT song_id, count(*) FILTER (WHERE status = 'Played') AS played, count(*) FILTER (WHERE status = 'Skipped') AS skipped
      FROM qi WHERE status IN ('Played', 'Skipped') GROUP BY song_id)
SELECT c.song_id, s.song_name, c.played, c.skipped, c.skipped / (c.played + c.skipped) AS skip_rate
FROM c JOIN songs s ON s.song_id = c.song_id
