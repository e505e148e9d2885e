-- Per session, the Playing item with the lowest id whose song and artist exist.
WITH qi AS (SELECT DISTINCT * FROM queue_items),
p AS (SELECT qi.session_id, qi.queue_item_id, s.song_name, a.artist_name, qi.started_at,
             row_number() OVER (PARTITION BY qi.session_id ORDER BY qi.queue_item_id) AS rn
      FROM qi JOIN songs s ON s.song_id = qi.song_id JOIN artists a ON a.artist_id = s.artist_id
      WHERE qi.status = 'Playing')
SELECT session_id, queue_item_id, song_name, artist_name, started_at FROM p WHERE rn = 1
