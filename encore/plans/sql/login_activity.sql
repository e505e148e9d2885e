-- Per user: logins, valid at 2026-12-31 00:00, revoked, latest login time.
SELECT user_id, count(*) AS logins,
       count(*) FILTER (WHERE created_at <= TIMESTAMP '2026-12-31 00:00:00' AND expires_at > TIMESTAMP '2026-12-31 00:00:00'
                        AND revoked_at IS NULL) AS active_logins,
       count(*) FILTER (WHERE revoked_at IS NOT NULL) AS revoked_logins, max(created_at) AS last_login_at
FROM logins GROUP BY user_id
