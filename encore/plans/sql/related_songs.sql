-- Per song, the ten others most alike by the sessions in which both were queued.
WITH q AS (SELECT DISTINCT session_id, song_id FROM queue_items WHERE song_id IN (SELECT song_id FROM songs)),
n AS (SELECT song_id, count(*) AS sessions FROM q GROUP BY 1),
p AS (SELECT x.song_id, y.song_id AS related_song_id, count(*) AS shared_sessions
      FROM q x JOIN q y ON x.session_id = y.session_id AND x.song_id <> y.song_id GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (SELECT p.*, shared_sessions / (a.sessions + b.sessions - shared_sessions) AS similarity
      FROM p JOIN n a ON a.song_id = p.song_id JOIN n b ON b.song_id = p.related_song_id)
SELECT song_id, related_song_id, CAST(row_number() OVER (PARTITION BY song_id
         ORDER BY similarity DESC, shared_sessions DESC, related_song_id) AS INTEGER) AS rank, shared_sessions, similarity
FROM s QUALIFY rank <= 10
