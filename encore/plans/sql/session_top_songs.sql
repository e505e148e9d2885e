-- Per session, the three songs with the most votes over all their items there.
WITH qi AS (SELECT DISTINCT * FROM queue_items), v AS (SELECT DISTINCT * FROM votes),
t AS (SELECT queue_item_id, count(*) AS n FROM v GROUP BY queue_item_id),
ss AS (SELECT qi.session_id, qi.song_id, s.song_name, CAST(coalesce(sum(t.n), 0) AS BIGINT) AS votes
       FROM qi JOIN songs s ON s.song_id = qi.song_id LEFT JOIN t ON t.queue_item_id = qi.queue_item_id
       GROUP BY qi.session_id, qi.song_id, s.song_name),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY votes DESC, song_id) AS rn FROM ss)
SELECT session_id, CAST(rn AS INTEGER) AS rank, song_id, song_name, votes FROM r WHERE rn <= 3
