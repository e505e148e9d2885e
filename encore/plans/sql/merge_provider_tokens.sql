-- Provider tokens upserted by user; the last update per user in (ts, request_id) order wins.
WITH req AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'token_update' AND user_id IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, request_id DESC) AS rn
                        FROM req) WHERE rn = 1)
SELECT coalesce(p.user_id, l.user_id) AS user_id,
       CASE WHEN l.user_id IS NOT NULL THEN l.provider_user_id ELSE p.provider_user_id END AS provider_user_id,
       CASE WHEN l.user_id IS NOT NULL THEN l.access_token ELSE p.access_token END AS access_token,
       CASE WHEN l.user_id IS NOT NULL THEN l.refresh_token ELSE p.refresh_token END AS refresh_token,
       CASE WHEN l.user_id IS NOT NULL THEN l.ts + to_seconds(l.expires_in) ELSE p.expires_at END AS expires_at,
       coalesce(p.created_at, l.ts) AS created_at,
       CASE WHEN l.user_id IS NOT NULL THEN l.ts ELSE p.updated_at END AS updated_at
FROM provider_tokens p FULL OUTER JOIN last l ON l.user_id = p.user_id
