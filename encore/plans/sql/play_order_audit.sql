-- Every song started, compared with all songs that waited in its session at that moment.
WITH q AS (SELECT DISTINCT * FROM queue_items), v AS (SELECT DISTINCT * FROM votes),
w AS (SELECT s.queue_item_id AS started, s.session_id, s.started_at AS t, q.queue_item_id, q.queued_at FROM q s JOIN q USING (session_id)
      WHERE s.started_at IS NOT NULL AND (q.queue_item_id = s.queue_item_id OR (q.queued_at <= s.started_at
        AND (q.started_at > s.started_at OR (q.started_at IS NULL AND q.status = 'Queued'))
        AND q.song_id IN (SELECT song_id FROM songs WHERE track_uri IS NOT NULL)))),
c AS (SELECT w.*, count(v.vote_id) AS votes FROM w LEFT JOIN v ON v.queue_item_id = w.queue_item_id AND v.created_at <= t GROUP BY ALL),
d AS (SELECT *, row_number() OVER (PARTITION BY started ORDER BY votes DESC, queued_at, queue_item_id) AS place,
        count(*) OVER (PARTITION BY started) AS waiting FROM c)
SELECT own.started AS queue_item_id, own.session_id, own.t AS started_at, own.votes, due.queue_item_id AS due_item_id,
       due.votes AS due_votes, own.waiting, due.queue_item_id = own.started AS in_order
FROM d own JOIN d due ON due.started = own.started AND due.place = 1 WHERE own.queue_item_id = own.started
