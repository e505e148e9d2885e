-- Vote requests applied in (ts, request_id) order; the first eligible request per (item, user) wins.
WITH req AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'vote'), qi AS (SELECT DISTINCT * FROM queue_items), v AS (SELECT DISTINCT * FROM votes),
el AS (SELECT req.request_id FROM req
       JOIN sessions s ON s.session_code = upper(rtrim(req.session_code)) AND s.status IN ('Pending', 'Active', 'Paused')
       JOIN qi ON qi.queue_item_id = req.queue_item_id AND qi.session_id = s.session_id AND qi.status IN ('Queued', 'Playing')),
c AS (SELECT req.*, el.request_id IS NOT NULL AS votable,
             EXISTS (SELECT 1 FROM v WHERE v.queue_item_id = req.queue_item_id AND v.user_id = req.user_id) AS stored
      FROM req LEFT JOIN el ON el.request_id = req.request_id),
w AS (SELECT request_id, row_number() OVER (PARTITION BY queue_item_id, user_id ORDER BY ts, request_id) AS rn
      FROM c WHERE user_id IS NOT NULL AND queue_item_id IS NOT NULL AND votable AND NOT stored),
o AS (SELECT c.request_id, c.ts, c.queue_item_id, c.user_id,
             CASE WHEN c.user_id IS NULL THEN 'not_logged_in' WHEN c.queue_item_id IS NULL THEN 'item_required'
                  WHEN NOT c.votable THEN 'item_not_found' WHEN w.rn IS NULL OR w.rn > 1 THEN 'already_voted'
                  ELSE 'voted' END AS outcome
      FROM c LEFT JOIN w ON w.request_id = c.request_id)
SELECT request_id, outcome, queue_item_id, user_id,
       CASE WHEN outcome = 'voted' THEN (SELECT max(vote_id) FROM votes)
            + row_number() OVER (PARTITION BY outcome = 'voted' ORDER BY ts, request_id) END AS vote_id
FROM o
