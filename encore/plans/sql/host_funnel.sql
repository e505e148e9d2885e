-- Sessions per week of creation that got a song, a vote and a play, each within a day of the step before.
WITH q AS (SELECT DISTINCT * FROM queue_items), v AS (SELECT DISTINCT * FROM votes),
a AS (SELECT s.session_id, created_at AS created, min(queued_at) AS queued FROM sessions s
      LEFT JOIN q ON q.session_id = s.session_id AND queued_at BETWEEN created_at AND created_at + INTERVAL 24 HOUR GROUP BY ALL),
b AS (SELECT a.*, min(v.created_at) AS voted FROM a LEFT JOIN (v JOIN q USING (queue_item_id))
        ON q.session_id = a.session_id AND v.created_at BETWEEN queued AND queued + INTERVAL 24 HOUR GROUP BY ALL),
c AS (SELECT b.*, min(started_at) AS played FROM b
      LEFT JOIN q ON q.session_id = b.session_id AND started_at BETWEEN voted AND voted + INTERVAL 24 HOUR GROUP BY ALL)
SELECT CAST(date_trunc('week', created) AS DATE) AS week, count(*) AS created, count(queued) AS queued, count(voted) AS voted,
       count(played) AS played, avg((epoch_us(played) - epoch_us(created)) / 6e7) AS minutes_to_play
FROM c GROUP BY 1
