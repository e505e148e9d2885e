-- The personal dashboard of every user.
WITH qi AS (SELECT DISTINCT * FROM queue_items), v AS (SELECT DISTINCT * FROM votes),
c AS (
  SELECT v.user_id, count(*) AS n, count(DISTINCT qi.session_id) AS s
  FROM v JOIN qi ON qi.queue_item_id = v.queue_item_id GROUP BY v.user_id),
vc AS (
  SELECT u.user_id, CAST(coalesce(c.n, 0) AS BIGINT) AS total_votes,
         CASE WHEN c.n IS NULL THEN NULL ELSE CAST(((200 * c.n + c.s) // (2 * c.s)) * 0.01 AS DECIMAL(10,2)) END AS average_session_votes
  FROM users u LEFT JOIN c ON c.user_id = u.user_id),
t AS (SELECT queue_item_id, count(*) AS n FROM v GROUP BY queue_item_id),
vr AS (
  SELECT qi.added_by_user_id AS user_id, qi.session_id, CAST(coalesce(sum(t.n), 0) AS BIGINT) AS votes_received
  FROM qi LEFT JOIN t ON t.queue_item_id = qi.queue_item_id GROUP BY qi.added_by_user_id, qi.session_id),
best AS (SELECT user_id, max(votes_received) AS m FROM vr GROUP BY user_id)
SELECT vc.user_id, vc.total_votes, vc.average_session_votes,
       CAST(coalesce(best.m, 0) AS BIGINT) AS max_votes_received_single_session
FROM vc LEFT JOIN best ON best.user_id = vc.user_id
