-- Artists merged into the lowest id of the same name, and the songs that moved with each.
WITH a AS (SELECT artist_id, min(artist_id) OVER (PARTITION BY lower(rtrim(artist_name, ' '))) AS kept FROM artists)
SELECT a.artist_id AS removed_artist_id, a.kept AS kept_artist_id, count(s.song_id) AS songs_moved
FROM a LEFT JOIN songs s ON s.artist_id = a.artist_id WHERE a.artist_id <> a.kept GROUP BY 1, 2
