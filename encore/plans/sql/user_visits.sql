-- Each user's requests, parted where more than half an hour passed.
WITH r AS (SELECT DISTINCT * FROM api_requests),
own AS (
  SELECT request_id, ts, endpoint, CASE WHEN endpoint = 'whoami' THEN l.user_id ELSE r.user_id END AS user_id
  FROM r LEFT JOIN logins l
    ON endpoint = 'whoami' AND l.token_hash = sha256(r.token) AND l.expires_at > r.ts AND l.revoked_at IS NULL),
s AS (SELECT *, coalesce(ts - lag(ts) OVER w <= INTERVAL 30 MINUTE, false) AS goes_on FROM own
      WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, request_id)),
n AS (SELECT *, CAST(sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts, request_id
                                                                    ROWS UNBOUNDED PRECEDING) AS INTEGER) AS visit_no FROM s)
SELECT user_id, visit_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
       arg_min(endpoint, (ts, request_id)) AS first_endpoint, arg_max(endpoint, (ts, request_id)) AS last_endpoint
FROM n GROUP BY user_id, visit_no
