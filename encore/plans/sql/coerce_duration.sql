-- Enqueue requests' duration text as whole seconds.
WITH req AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'enqueue'),
p AS (SELECT request_id, duration_seconds AS raw,
             TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(duration_seconds, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                           THEN regexp_replace(duration_seconds, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') END AS DECIMAL(38,12)) AS n
      FROM req)
SELECT request_id, raw, CASE WHEN n IS NULL OR n = 0 THEN 1 ELSE CAST(trunc(n) AS INTEGER) END AS seconds FROM p
