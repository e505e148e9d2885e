-- The caller's current role in the named session, else NULL.
WITH req AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'role')
SELECT req.request_id, s.session_id, p.role
FROM req LEFT JOIN sessions s ON s.session_code = upper(rtrim(req.session_code))
LEFT JOIN participants p ON p.session_id = s.session_id AND p.user_id = req.user_id AND p.left_at IS NULL
