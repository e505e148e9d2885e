-- The three most queued songs (any status), by count, folded name, id.
WITH qi AS (SELECT DISTINCT * FROM queue_items),
c AS (
  SELECT s.song_id, s.song_name, a.artist_name, count(*) AS queue_count
  FROM qi JOIN songs s ON s.song_id = qi.song_id JOIN artists a ON a.artist_id = s.artist_id
  GROUP BY s.song_id, s.song_name, a.artist_name)
SELECT CAST(row_number() OVER (ORDER BY queue_count DESC, lower(rtrim(song_name)), song_id) AS INTEGER) AS rank,
       song_id, song_name, artist_name, queue_count
FROM c ORDER BY rank LIMIT 3
