-- Every search compared with every song by their runs of three characters.
WITH texts AS (
  SELECT DISTINCT 'q' AS kind, NULL AS song_id, query_text AS text FROM search_responses UNION ALL
  SELECT 's', song_id, song_name || coalesce(' ' || artist_name, '') FROM songs LEFT JOIN artists USING (artist_id)),
f AS (SELECT DISTINCT kind, song_id, trim(regexp_replace(lower(text), '\s+', ' ', 'g')) AS text FROM texts),
x AS (SELECT *, list_distinct([substr('  ' || text || ' ', i, 3) FOR i IN range(1, length(text) + 2)]) AS grams FROM f),
r AS (
  SELECT q.text AS search, s.song_id, len(list_intersect(q.grams, s.grams)) / len(q.grams) AS score, len(s.grams) AS size
  FROM x q JOIN x s ON q.kind = 'q' AND s.kind = 's' AND q.text <> ''),
n AS (SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, size, song_id) AS rank FROM r WHERE score >= 0.5)
SELECT search, song_id, CAST(rank AS INTEGER) AS rank, score FROM n WHERE rank <= 10
