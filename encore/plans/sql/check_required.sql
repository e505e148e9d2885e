-- NOT NULL and text length violations.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'not_null:user_id' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM users) WHERE user_id IS NULL
  UNION ALL
  SELECT 'users' AS table_name, 'not_null:username' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM users) WHERE username IS NULL
  UNION ALL
  SELECT 'users' AS table_name, 'not_null:password_hash' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM users) WHERE password_hash IS NULL
  UNION ALL
  SELECT 'users' AS table_name, 'not_null:created_at' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM users) WHERE created_at IS NULL
  UNION ALL
  SELECT 'users', 'length:username', CAST(user_id AS VARCHAR) FROM (SELECT DISTINCT * FROM users) WHERE length(username) > 50
  UNION ALL
  SELECT 'users', 'length:password_hash', CAST(user_id AS VARCHAR) FROM (SELECT DISTINCT * FROM users) WHERE length(password_hash) > 255
  UNION ALL
  SELECT 'users', 'length:first_name', CAST(user_id AS VARCHAR) FROM (SELECT DISTINCT * FROM users) WHERE length(first_name) > 100
  UNION ALL
  SELECT 'users', 'length:last_name', CAST(user_id AS VARCHAR) FROM (SELECT DISTINCT * FROM users) WHERE length(last_name) > 100
  UNION ALL
  SELECT 'users', 'length:display_name', CAST(user_id AS VARCHAR) FROM (SELECT DISTINCT * FROM users) WHERE length(display_name) > 100
  UNION ALL
  SELECT 'logins' AS table_name, 'not_null:login_id' AS constraint_name, CAST(login_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM logins) WHERE login_id IS NULL
  UNION ALL
  SELECT 'logins' AS table_name, 'not_null:user_id' AS constraint_name, CAST(login_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM logins) WHERE user_id IS NULL
  UNION ALL
  SELECT 'logins' AS table_name, 'not_null:token_hash' AS constraint_name, CAST(login_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM logins) WHERE token_hash IS NULL
  UNION ALL
  SELECT 'logins' AS table_name, 'not_null:created_at' AS constraint_name, CAST(login_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM logins) WHERE created_at IS NULL
  UNION ALL
  SELECT 'logins' AS table_name, 'not_null:expires_at' AS constraint_name, CAST(login_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM logins) WHERE expires_at IS NULL
  UNION ALL
  SELECT 'logins', 'length:token_hash', CAST(login_id AS VARCHAR) FROM (SELECT DISTINCT * FROM logins) WHERE length(token_hash) > 255
  UNION ALL
  SELECT 'provider_tokens' AS table_name, 'not_null:user_id' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM provider_tokens) WHERE user_id IS NULL
  UNION ALL
  SELECT 'provider_tokens' AS table_name, 'not_null:access_token' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM provider_tokens) WHERE access_token IS NULL
  UNION ALL
  SELECT 'provider_tokens' AS table_name, 'not_null:refresh_token' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM provider_tokens) WHERE refresh_token IS NULL
  UNION ALL
  SELECT 'provider_tokens' AS table_name, 'not_null:expires_at' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM provider_tokens) WHERE expires_at IS NULL
  UNION ALL
  SELECT 'provider_tokens' AS table_name, 'not_null:created_at' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM provider_tokens) WHERE created_at IS NULL
  UNION ALL
  SELECT 'provider_tokens' AS table_name, 'not_null:updated_at' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM provider_tokens) WHERE updated_at IS NULL
  UNION ALL
  SELECT 'provider_tokens', 'length:provider_user_id', CAST(user_id AS VARCHAR) FROM (SELECT DISTINCT * FROM provider_tokens) WHERE length(provider_user_id) > 255
  UNION ALL
  SELECT 'artists' AS table_name, 'not_null:artist_id' AS constraint_name, CAST(artist_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM artists) WHERE artist_id IS NULL
  UNION ALL
  SELECT 'artists' AS table_name, 'not_null:artist_name' AS constraint_name, CAST(artist_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM artists) WHERE artist_name IS NULL
  UNION ALL
  SELECT 'artists' AS table_name, 'not_null:created_at' AS constraint_name, CAST(artist_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM artists) WHERE created_at IS NULL
  UNION ALL
  SELECT 'artists', 'length:artist_name', CAST(artist_id AS VARCHAR) FROM (SELECT DISTINCT * FROM artists) WHERE length(artist_name) > 255
  UNION ALL
  SELECT 'artists', 'length:external_artist_id', CAST(artist_id AS VARCHAR) FROM (SELECT DISTINCT * FROM artists) WHERE length(external_artist_id) > 64
  UNION ALL
  SELECT 'songs' AS table_name, 'not_null:song_id' AS constraint_name, CAST(song_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM songs) WHERE song_id IS NULL
  UNION ALL
  SELECT 'songs' AS table_name, 'not_null:song_name' AS constraint_name, CAST(song_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM songs) WHERE song_name IS NULL
  UNION ALL
  SELECT 'songs' AS table_name, 'not_null:artist_id' AS constraint_name, CAST(song_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM songs) WHERE artist_id IS NULL
  UNION ALL
  SELECT 'songs' AS table_name, 'not_null:duration_seconds' AS constraint_name, CAST(song_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM songs) WHERE duration_seconds IS NULL
  UNION ALL
  SELECT 'songs' AS table_name, 'not_null:is_explicit' AS constraint_name, CAST(song_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM songs) WHERE is_explicit IS NULL
  UNION ALL
  SELECT 'songs' AS table_name, 'not_null:created_at' AS constraint_name, CAST(song_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM songs) WHERE created_at IS NULL
  UNION ALL
  SELECT 'songs', 'length:track_id', CAST(song_id AS VARCHAR) FROM (SELECT DISTINCT * FROM songs) WHERE length(track_id) > 64
  UNION ALL
  SELECT 'songs', 'length:track_uri', CAST(song_id AS VARCHAR) FROM (SELECT DISTINCT * FROM songs) WHERE length(track_uri) > 255
  UNION ALL
  SELECT 'songs', 'length:song_name', CAST(song_id AS VARCHAR) FROM (SELECT DISTINCT * FROM songs) WHERE length(song_name) > 255
  UNION ALL
  SELECT 'songs', 'length:album_name', CAST(song_id AS VARCHAR) FROM (SELECT DISTINCT * FROM songs) WHERE length(album_name) > 255
  UNION ALL
  SELECT 'sessions' AS table_name, 'not_null:session_id' AS constraint_name, CAST(session_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM sessions) WHERE session_id IS NULL
  UNION ALL
  SELECT 'sessions' AS table_name, 'not_null:session_code' AS constraint_name, CAST(session_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM sessions) WHERE session_code IS NULL
  UNION ALL
  SELECT 'sessions' AS table_name, 'not_null:session_name' AS constraint_name, CAST(session_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM sessions) WHERE session_name IS NULL
  UNION ALL
  SELECT 'sessions' AS table_name, 'not_null:created_by_user_id' AS constraint_name, CAST(session_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM sessions) WHERE created_by_user_id IS NULL
  UNION ALL
  SELECT 'sessions' AS table_name, 'not_null:created_at' AS constraint_name, CAST(session_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM sessions) WHERE created_at IS NULL
  UNION ALL
  SELECT 'sessions' AS table_name, 'not_null:status' AS constraint_name, CAST(session_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM sessions) WHERE status IS NULL
  UNION ALL
  SELECT 'sessions', 'length:session_code', CAST(session_id AS VARCHAR) FROM (SELECT DISTINCT * FROM sessions) WHERE length(session_code) > 5
  UNION ALL
  SELECT 'sessions', 'length:session_name', CAST(session_id AS VARCHAR) FROM (SELECT DISTINCT * FROM sessions) WHERE length(session_name) > 255
  UNION ALL
  SELECT 'sessions', 'length:status', CAST(session_id AS VARCHAR) FROM (SELECT DISTINCT * FROM sessions) WHERE length(status) > 16
  UNION ALL
  SELECT 'participants' AS table_name, 'not_null:participant_id' AS constraint_name, CAST(participant_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM participants) WHERE participant_id IS NULL
  UNION ALL
  SELECT 'participants' AS table_name, 'not_null:session_id' AS constraint_name, CAST(participant_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM participants) WHERE session_id IS NULL
  UNION ALL
  SELECT 'participants' AS table_name, 'not_null:user_id' AS constraint_name, CAST(participant_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM participants) WHERE user_id IS NULL
  UNION ALL
  SELECT 'participants' AS table_name, 'not_null:joined_at' AS constraint_name, CAST(participant_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM participants) WHERE joined_at IS NULL
  UNION ALL
  SELECT 'participants' AS table_name, 'not_null:role' AS constraint_name, CAST(participant_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM participants) WHERE role IS NULL
  UNION ALL
  SELECT 'participants', 'length:role', CAST(participant_id AS VARCHAR) FROM (SELECT DISTINCT * FROM participants) WHERE length(role) > 16
  UNION ALL
  SELECT 'queue_items' AS table_name, 'not_null:queue_item_id' AS constraint_name, CAST(queue_item_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM queue_items) WHERE queue_item_id IS NULL
  UNION ALL
  SELECT 'queue_items' AS table_name, 'not_null:session_id' AS constraint_name, CAST(queue_item_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM queue_items) WHERE session_id IS NULL
  UNION ALL
  SELECT 'queue_items' AS table_name, 'not_null:song_id' AS constraint_name, CAST(queue_item_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM queue_items) WHERE song_id IS NULL
  UNION ALL
  SELECT 'queue_items' AS table_name, 'not_null:added_by_user_id' AS constraint_name, CAST(queue_item_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM queue_items) WHERE added_by_user_id IS NULL
  UNION ALL
  SELECT 'queue_items' AS table_name, 'not_null:position' AS constraint_name, CAST(queue_item_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM queue_items) WHERE position IS NULL
  UNION ALL
  SELECT 'queue_items' AS table_name, 'not_null:queued_at' AS constraint_name, CAST(queue_item_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM queue_items) WHERE queued_at IS NULL
  UNION ALL
  SELECT 'queue_items' AS table_name, 'not_null:status' AS constraint_name, CAST(queue_item_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM queue_items) WHERE status IS NULL
  UNION ALL
  SELECT 'queue_items', 'length:status', CAST(queue_item_id AS VARCHAR) FROM (SELECT DISTINCT * FROM queue_items) WHERE length(status) > 32
  UNION ALL
  SELECT 'votes' AS table_name, 'not_null:vote_id' AS constraint_name, CAST(vote_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM votes) WHERE vote_id IS NULL
  UNION ALL
  SELECT 'votes' AS table_name, 'not_null:queue_item_id' AS constraint_name, CAST(vote_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM votes) WHERE queue_item_id IS NULL
  UNION ALL
  SELECT 'votes' AS table_name, 'not_null:user_id' AS constraint_name, CAST(vote_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM votes) WHERE user_id IS NULL
  UNION ALL
  SELECT 'votes' AS table_name, 'not_null:vote_type' AS constraint_name, CAST(vote_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM votes) WHERE vote_type IS NULL
  UNION ALL
  SELECT 'votes' AS table_name, 'not_null:vote_value' AS constraint_name, CAST(vote_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM votes) WHERE vote_value IS NULL
  UNION ALL
  SELECT 'votes' AS table_name, 'not_null:created_at' AS constraint_name, CAST(vote_id AS VARCHAR) AS row_key FROM (SELECT DISTINCT * FROM votes) WHERE created_at IS NULL
  UNION ALL
  SELECT 'votes', 'length:vote_type', CAST(vote_id AS VARCHAR) FROM (SELECT DISTINCT * FROM votes) WHERE length(vote_type) > 16)
