-- Per session: Played items whose song exists, their catalog seconds, two-decimal mean.
WITH qi AS (SELECT DISTINCT * FROM queue_items),
p AS (
  SELECT qi.session_id, count(*) AS n, sum(s.duration_seconds) AS secs
  FROM qi JOIN songs s ON s.song_id = qi.song_id WHERE qi.status = 'Played' GROUP BY qi.session_id)
SELECT se.session_code, CAST(coalesce(p.n, 0) AS BIGINT) AS total_songs_played,
       CAST(coalesce(p.secs, 0) AS BIGINT) AS total_playback_duration_seconds,
       CASE WHEN p.n IS NULL THEN CAST(0 AS DECIMAL(10,2)) ELSE CAST(((200 * p.secs + p.n) // (2 * p.n)) * 0.01 AS DECIMAL(10,2)) END
         AS average_song_length_seconds
FROM sessions se LEFT JOIN p ON p.session_id = se.session_id
