-- Every typed session code stripped of surrounding white space and upper-cased.
SELECT DISTINCT request_id, session_code AS raw_code, upper(regexp_replace(session_code, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS normalized_code
FROM api_requests WHERE session_code IS NOT NULL
