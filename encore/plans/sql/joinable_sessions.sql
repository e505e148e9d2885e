-- Join requests resolved to Pending or Active sessions.
WITH req AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'join'),
r AS (SELECT request_id, upper(regexp_replace(session_code, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS code FROM req),
s AS (SELECT * FROM sessions WHERE status IN ('Pending', 'Active'))
SELECT r.request_id,
       CASE WHEN r.code IS NULL OR r.code = '' THEN 'code_required' WHEN s.session_id IS NULL THEN 'invalid_code' ELSE 'ok' END
         AS outcome,
       r.code AS session_code, s.session_id, s.session_name, s.status
FROM r LEFT JOIN s ON s.session_code = r.code
