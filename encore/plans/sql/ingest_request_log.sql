-- Per endpoint: rows read, distinct kept requests and distinct quarantined ones.
WITH d AS (SELECT DISTINCT * FROM api_requests),
k AS (SELECT *, endpoint IN ('signup', 'login', 'whoami', 'create_session', 'join', 'role', 'enqueue', 'vote', 'tick',
                             'sync', 'token_update') AND request_id IS NOT NULL AND ts IS NOT NULL AS ok FROM d),
r AS (SELECT endpoint, count(*) AS rows_read FROM api_requests GROUP BY endpoint)
SELECT r.endpoint, r.rows_read, count(*) FILTER (WHERE k.ok) AS rows_kept, count(*) FILTER (WHERE NOT k.ok) AS rows_quarantined
FROM r JOIN k ON k.endpoint = r.endpoint GROUP BY r.endpoint, r.rows_read
