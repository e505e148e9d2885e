-- One overview row per session.
WITH qi AS (SELECT DISTINCT * FROM queue_items), v AS (SELECT DISTINCT * FROM votes),
p AS (SELECT session_id, count(*) AS n FROM (SELECT DISTINCT * FROM participants) GROUP BY session_id),
i AS (SELECT session_id, count(*) AS n, count(*) FILTER (WHERE status = 'Played') AS played FROM qi GROUP BY session_id),
sv AS (SELECT qi.session_id, count(*) AS n, count(DISTINCT v.user_id) AS voters
       FROM v JOIN qi ON qi.queue_item_id = v.queue_item_id GROUP BY qi.session_id)
SELECT se.session_id, se.session_code, se.status, u.username AS host_username,
       CAST(coalesce(p.n, 0) AS BIGINT) AS participants, CAST(coalesce(i.n, 0) AS BIGINT) AS items,
       CAST(coalesce(i.played, 0) AS BIGINT) AS played_items, CAST(coalesce(sv.n, 0) AS BIGINT) AS votes,
       CAST(coalesce(sv.voters, 0) AS BIGINT) AS distinct_voters
FROM sessions se LEFT JOIN users u ON u.user_id = se.created_by_user_id
LEFT JOIN p ON p.session_id = se.session_id LEFT JOIN i ON i.session_id = se.session_id
LEFT JOIN sv ON sv.session_id = se.session_id
