-- Per session, the highest position plus one (1 when empty).
WITH qi AS (SELECT DISTINCT * FROM queue_items)
SELECT se.session_id, CAST(coalesce(max(qi.position), 0) + 1 AS INTEGER) AS next_position
FROM sessions se LEFT JOIN qi ON qi.session_id = se.session_id GROUP BY se.session_id
