-- Each song's length as m:ss.
SELECT song_id, duration_seconds, printf('%d:%02d', duration_seconds // 60, duration_seconds % 60) AS clock FROM songs
