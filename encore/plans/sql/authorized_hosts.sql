-- Sync requests made by the host of an open session.
WITH req AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'sync')
SELECT req.request_id, s.session_id, req.user_id
FROM req JOIN sessions s ON s.session_code = upper(rtrim(req.session_code)) AND s.status IN ('Pending', 'Active', 'Paused')
WHERE req.user_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM participants p WHERE p.session_id = s.session_id AND p.user_id = req.user_id AND p.role = 'Host')
