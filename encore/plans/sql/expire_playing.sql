-- Playing items whose song ended strictly before 2026-12-31 00:00.
WITH qi AS (SELECT DISTINCT * FROM queue_items)
SELECT qi.queue_item_id, qi.session_id, qi.started_at, TIMESTAMP '2026-12-31 00:00:00' AS ended_at
FROM qi JOIN songs s ON s.song_id = qi.song_id
WHERE qi.status = 'Playing' AND qi.started_at IS NOT NULL
  AND qi.started_at + to_seconds(s.duration_seconds) < TIMESTAMP '2026-12-31 00:00:00'
