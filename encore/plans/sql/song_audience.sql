-- Who was in the session while each song played, and for how long, by comparing every play with every presence.
WITH plays AS (SELECT DISTINCT * FROM queue_items WHERE started_at < ended_at),
p AS (
  SELECT DISTINCT p.session_id, user_id, joined_at AS a, coalesce(left_at, s.ended_at, TIMESTAMP '2026-12-31') AS b
  FROM participants p LEFT JOIN sessions s USING (session_id)),
o AS (SELECT *, max(b) OVER (PARTITION BY session_id, user_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r
      FROM p WHERE a < b),
g AS (SELECT *, sum(CASE WHEN r >= a THEN 0 ELSE 1 END) OVER (PARTITION BY session_id, user_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS n
      FROM o),
present AS (SELECT session_id, user_id, min(a) AS a, max(b) AS b FROM g GROUP BY session_id, user_id, n),
heard AS (
  SELECT song_id, queue_item_id, user_id,
         sum(epoch_us(least(b, ended_at)) - epoch_us(greatest(a, started_at))) / 1e6 AS seconds
  FROM plays JOIN present USING (session_id) WHERE a < ended_at AND started_at < b GROUP BY ALL)
SELECT song_id, count(DISTINCT plays.queue_item_id) AS plays, count(DISTINCT user_id) AS listeners,
       count(user_id) AS hearings, coalesce(sum(seconds), 0) AS heard_seconds
FROM plays LEFT JOIN heard USING (song_id, queue_item_id) GROUP BY song_id
