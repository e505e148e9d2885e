-- Per UTC date: sessions created, items queued, votes cast, logins created.
WITH qi AS (SELECT DISTINCT * FROM queue_items), v AS (SELECT DISTINCT * FROM votes),
ev AS (
  SELECT CAST(created_at AS DATE) AS day, 's' AS k FROM sessions
  UNION ALL SELECT CAST(queued_at AS DATE), 'q' FROM qi
  UNION ALL SELECT CAST(created_at AS DATE), 'v' FROM v
  UNION ALL SELECT CAST(created_at AS DATE), 'l' FROM logins)
SELECT day, count(*) FILTER (WHERE k = 's') AS sessions_created, count(*) FILTER (WHERE k = 'q') AS items_queued,
       count(*) FILTER (WHERE k = 'v') AS votes_cast, count(*) FILTER (WHERE k = 'l') AS logins_created
FROM ev GROUP BY day
