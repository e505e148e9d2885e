-- The most users present at one moment of each day, tried at every midnight and every time someone joined.
WITH q AS (SELECT DISTINCT * FROM queue_items), v AS (SELECT DISTINCT * FROM votes),
m AS (
  SELECT session_id, greatest(created_at, started_at, ended_at) AS moment FROM sessions UNION ALL
  SELECT session_id, greatest(joined_at, left_at) FROM participants UNION ALL
  SELECT session_id, greatest(queued_at, started_at, ended_at) FROM q UNION ALL
  SELECT session_id, created_at FROM v JOIN q USING (queue_item_id)),
idle AS (
  SELECT session_id, max(moment) AS last_at FROM m JOIN sessions s USING (session_id)
  WHERE s.status IN ('Pending', 'Active', 'Paused') GROUP BY 1 HAVING max(moment) < TIMESTAMP '2026-12-30'),
p AS (
  SELECT user_id, joined_at AS a, coalesce(left_at, last_at, s.ended_at, TIMESTAMP '2026-12-31') AS b
  FROM participants LEFT JOIN sessions s USING (session_id) LEFT JOIN idle USING (session_id)),
present AS (SELECT * FROM p WHERE a < b),
days AS (SELECT unnest(generate_series((SELECT date_trunc('day', min(a)) FROM present), (SELECT max(b) FROM present), INTERVAL 1 DAY)) AS moment),
moments AS (SELECT CAST(moment AS TIMESTAMP) AS moment FROM days UNION SELECT a FROM present),
n AS (SELECT moment, count(DISTINCT user_id) AS users FROM moments JOIN present ON a <= moment AND moment < b GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, max(users) AS peak_users, arg_min(moment, (-users, moment)) AS peak_at FROM n GROUP BY 1
