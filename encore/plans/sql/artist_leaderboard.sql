-- All-time top ten artists by items queued in any status.
WITH qi AS (SELECT DISTINCT * FROM queue_items),
t AS (
  SELECT a.artist_id, a.artist_name, count(*) AS songs_queued, sum(s.duration_seconds) AS total
  FROM qi JOIN songs s ON s.song_id = qi.song_id JOIN artists a ON a.artist_id = s.artist_id
  
  GROUP BY a.artist_id, a.artist_name),
r AS (
  SELECT *, row_number() OVER (ORDER BY songs_queued DESC, total DESC, lower(rtrim(artist_name)), artist_id) AS rn
  FROM t)
SELECT CAST(rn AS INTEGER) AS rank, artist_id, artist_name, songs_queued,
       CAST(total AS BIGINT) AS total_play_time_seconds,
       CAST(((200 * total + songs_queued) // (2 * songs_queued)) * 0.01 AS DECIMAL(10,2)) AS average_song_duration_seconds
FROM r WHERE rn <= 10
