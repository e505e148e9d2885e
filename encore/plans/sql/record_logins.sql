-- Login requests resolved to accounts; a login row appended per request with a token.
WITH req AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'login'),
r AS (SELECT request_id, ts, token, nullif(regexp_replace(username, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS typed FROM req),
l AS (SELECT r.*, u.user_id,
             CASE WHEN r.typed IS NULL THEN 'username_required' WHEN u.user_id IS NULL THEN 'not_found'
                  WHEN r.token IS NULL OR r.token = '' THEN 'token_required' ELSE 'recorded' END AS outcome
      FROM r LEFT JOIN users u ON lower(rtrim(u.username)) = lower(rtrim(r.typed)))
SELECT request_id, outcome, user_id,
       CASE WHEN outcome = 'recorded' THEN (SELECT max(login_id) FROM logins)
            + row_number() OVER (PARTITION BY outcome = 'recorded' ORDER BY ts, request_id) END AS login_id,
       CASE WHEN outcome = 'recorded' THEN sha256(token) END AS token_hash,
       CASE WHEN outcome = 'recorded' THEN ts END AS created_at,
       CASE WHEN outcome = 'recorded' THEN ts + INTERVAL 7 DAY END AS expires_at
FROM l
