-- Vote requests whose item is Queued or Playing in the named open session.
WITH req AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'vote'), qi AS (SELECT DISTINCT * FROM queue_items)
SELECT req.request_id, req.queue_item_id, s.session_id
FROM req JOIN sessions s ON s.session_code = upper(rtrim(req.session_code)) AND s.status IN ('Pending', 'Active', 'Paused')
JOIN qi ON qi.queue_item_id = req.queue_item_id AND qi.session_id = s.session_id AND qi.status IN ('Queued', 'Playing')
