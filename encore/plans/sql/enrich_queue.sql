-- Items joined to song, artist and adding user.
WITH qi AS (SELECT DISTINCT * FROM queue_items), v AS (SELECT DISTINCT * FROM votes),
e AS (
  SELECT qi.queue_item_id, qi.session_id, qi.position, qi.status, qi.queued_at, s.song_id, s.song_name,
         s.duration_seconds, s.album_name, a.artist_id, a.artist_name, qi.added_by_user_id, u.username AS added_by
  FROM qi JOIN songs s ON s.song_id = qi.song_id JOIN artists a ON a.artist_id = s.artist_id
  JOIN users u ON u.user_id = qi.added_by_user_id),
t AS (SELECT queue_item_id, count(*) AS n FROM v GROUP BY queue_item_id),
rq AS (
  SELECT e.session_id, e.queue_item_id, e.status, e.queued_at, CAST(coalesce(t.n, 0) AS BIGINT) AS vote_count,
         CAST(row_number() OVER (PARTITION BY e.session_id ORDER BY coalesce(t.n, 0) DESC, e.queued_at, e.queue_item_id)
              AS INTEGER) AS rank
  FROM e LEFT JOIN t ON t.queue_item_id = e.queue_item_id)
SELECT * FROM e
