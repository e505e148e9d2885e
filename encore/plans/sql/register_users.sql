-- Sign-ups applied in (ts, request_id) order; the first valid request per folded name wins.
WITH req AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'signup'),
r AS (SELECT request_id, ts, regexp_replace(username, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS username, regexp_replace(password_hash, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS pw FROM req),
c AS (SELECT r.*, coalesce(r.username, '') = '' AS no_name, coalesce(r.pw, '') = '' AS no_pw,
             EXISTS (SELECT 1 FROM users u WHERE lower(rtrim(u.username)) = lower(rtrim(r.username))) AS stored
      FROM r),
w AS (SELECT request_id, row_number() OVER (PARTITION BY lower(rtrim(username)) ORDER BY ts, request_id) AS rn
      FROM c WHERE NOT no_name AND NOT no_pw AND NOT stored),
o AS (SELECT c.request_id, c.ts, c.username,
             CASE WHEN c.no_name THEN 'username_required' WHEN c.no_pw THEN 'password_required'
                  WHEN w.rn IS NULL OR w.rn > 1 THEN 'username_taken' ELSE 'created' END AS outcome
      FROM c LEFT JOIN w ON w.request_id = c.request_id)
SELECT request_id, outcome, username,
       CASE WHEN outcome = 'created' THEN (SELECT max(user_id) FROM users)
            + row_number() OVER (PARTITION BY outcome = 'created' ORDER BY ts, request_id) END AS user_id
FROM o
