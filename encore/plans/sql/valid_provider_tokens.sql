-- Provider tokens expiring strictly after 2026-12-31 00:00.
SELECT user_id, provider_user_id, access_token, expires_at FROM provider_tokens
WHERE expires_at > TIMESTAMP '2026-12-31 00:00:00'
