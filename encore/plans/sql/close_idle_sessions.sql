-- Open sessions without activity since the day before the snapshot, ended at their last activity.
WITH q AS (SELECT DISTINCT * FROM queue_items), v AS (SELECT DISTINCT * FROM votes),
p AS (SELECT DISTINCT * FROM participants),
m AS (
  SELECT session_id, greatest(created_at, started_at, ended_at) AS moment FROM sessions UNION ALL
  SELECT session_id, greatest(joined_at, left_at) FROM p UNION ALL
  SELECT session_id, greatest(queued_at, started_at, ended_at) FROM q UNION ALL
  SELECT session_id, created_at FROM v JOIN q USING (queue_item_id)),
idle AS (
  SELECT session_id, max(moment) AS ended_at FROM m JOIN sessions s USING (session_id)
  WHERE s.status IN ('Pending', 'Active', 'Paused') GROUP BY 1 HAVING max(moment) < TIMESTAMP '2026-12-30')
SELECT session_id, ended_at,
       (SELECT count(*) FROM q WHERE q.session_id = idle.session_id AND status = 'Playing') AS songs_stopped,
       (SELECT count(*) FROM p WHERE p.session_id = idle.session_id AND left_at IS NULL) AS members_left
FROM idle
