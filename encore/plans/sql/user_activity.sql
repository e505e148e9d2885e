-- Per user: sessions created and joined, items added, votes cast and received.
WITH qi AS (SELECT DISTINCT * FROM queue_items), v AS (SELECT DISTINCT * FROM votes),
t AS (SELECT queue_item_id, count(*) AS n FROM v GROUP BY queue_item_id),
c AS (SELECT created_by_user_id AS user_id, count(*) AS n FROM sessions GROUP BY 1),
j AS (SELECT user_id, count(*) AS n FROM participants GROUP BY 1),
a AS (SELECT qi.added_by_user_id AS user_id, count(*) AS n, sum(t.n) AS received
      FROM qi LEFT JOIN t ON t.queue_item_id = qi.queue_item_id GROUP BY 1),
vc AS (SELECT user_id, count(*) AS n FROM v GROUP BY 1)
SELECT u.user_id, CAST(coalesce(c.n, 0) AS BIGINT) AS sessions_created, CAST(coalesce(j.n, 0) AS BIGINT) AS sessions_joined,
       CAST(coalesce(a.n, 0) AS BIGINT) AS items_added, CAST(coalesce(vc.n, 0) AS BIGINT) AS votes_cast,
       CAST(coalesce(a.received, 0) AS BIGINT) AS votes_received
FROM users u LEFT JOIN c ON c.user_id = u.user_id LEFT JOIN j ON j.user_id = u.user_id
LEFT JOIN a ON a.user_id = u.user_id LEFT JOIN vc ON vc.user_id = u.user_id
