-- Login requests' typed usernames resolved to stored accounts.
WITH req AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'login'),
r AS (SELECT request_id, nullif(regexp_replace(username, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS typed FROM req)
SELECT r.request_id,
       CASE WHEN r.typed IS NULL THEN 'username_required' WHEN u.user_id IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
       u.user_id, u.username, u.password_hash, u.created_at
FROM r LEFT JOIN users u ON lower(rtrim(u.username)) = lower(rtrim(r.typed))
