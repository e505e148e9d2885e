-- Who-am-i requests attributed to the login whose token they present.
WITH req AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'whoami')
SELECT req.request_id, req.ts, l.user_id, l.login_id
FROM req LEFT JOIN logins l ON l.token_hash = sha256(req.token) AND l.expires_at > req.ts AND l.revoked_at IS NULL
