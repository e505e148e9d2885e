-- Every typed session code upper-cased, non-letters removed, first five kept.
WITH c AS (SELECT DISTINCT request_id, session_code AS raw_code,
                  substr(regexp_replace(upper(session_code), '[^A-Z]', '', 'g'), 1, 5) AS sanitized_code
           FROM api_requests WHERE session_code IS NOT NULL)
SELECT request_id, raw_code, sanitized_code, length(sanitized_code) = 5 AS usable FROM c
