-- Folded artist names held by two or more artists, and the lowest id.
SELECT lower(rtrim(artist_name)) AS folded_name, count(*) AS artist_count, min(artist_id) AS resolved_artist_id
FROM artists GROUP BY 1 HAVING count(*) >= 2
