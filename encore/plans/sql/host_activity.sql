-- Per session creator: sessions, open sessions, Played items and votes in their sessions.
WITH qi AS (SELECT DISTINCT * FROM queue_items), v AS (SELECT DISTINCT * FROM votes),
items AS (SELECT session_id, count(*) FILTER (WHERE status = 'Played') AS played FROM qi GROUP BY session_id),
sv AS (SELECT qi.session_id, count(*) AS n FROM v JOIN qi ON qi.queue_item_id = v.queue_item_id GROUP BY qi.session_id)
SELECT se.created_by_user_id AS user_id, count(*) AS sessions_created,
       count(*) FILTER (WHERE se.status IN ('Pending', 'Active', 'Paused')) AS open_sessions,
       CAST(coalesce(sum(items.played), 0) AS BIGINT) AS songs_played,
       CAST(coalesce(sum(sv.n), 0) AS BIGINT) AS votes_in_sessions
FROM sessions se LEFT JOIN items ON items.session_id = se.session_id LEFT JOIN sv ON sv.session_id = se.session_id
GROUP BY se.created_by_user_id
