-- Per session, the first Queued item with a playable song in board order.
WITH qi AS (SELECT DISTINCT * FROM queue_items), v AS (SELECT DISTINCT * FROM votes),
t AS (SELECT queue_item_id, count(*) AS n FROM v GROUP BY queue_item_id),
c AS (SELECT qi.session_id, qi.queue_item_id, s.track_uri, s.song_name, a.artist_name,
             CAST(coalesce(t.n, 0) AS BIGINT) AS vote_count,
             row_number() OVER (PARTITION BY qi.session_id ORDER BY coalesce(t.n, 0) DESC, qi.queued_at, qi.queue_item_id) AS rn
      FROM qi JOIN songs s ON s.song_id = qi.song_id JOIN artists a ON a.artist_id = s.artist_id
      LEFT JOIN t ON t.queue_item_id = qi.queue_item_id
      WHERE qi.status = 'Queued' AND s.track_uri IS NOT NULL)
SELECT session_id, queue_item_id, track_uri, song_name, artist_name, vote_count FROM c WHERE rn = 1
