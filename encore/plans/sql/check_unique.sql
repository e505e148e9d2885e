-- Key values held by two or more distinct rows.
  SELECT 'users' AS table_name, 'pk_users' AS constraint_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM users) WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
  SELECT 'logins' AS table_name, 'pk_logins' AS constraint_name, CAST(login_id AS VARCHAR) AS key_value, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM logins) WHERE login_id IS NOT NULL GROUP BY login_id HAVING count(*) > 1
UNION ALL
  SELECT 'provider_tokens' AS table_name, 'pk_provider_tokens' AS constraint_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM provider_tokens) WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
  SELECT 'artists' AS table_name, 'pk_artists' AS constraint_name, CAST(artist_id AS VARCHAR) AS key_value, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM artists) WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1
UNION ALL
  SELECT 'songs' AS table_name, 'pk_songs' AS constraint_name, CAST(song_id AS VARCHAR) AS key_value, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM songs) WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
UNION ALL
  SELECT 'sessions' AS table_name, 'pk_sessions' AS constraint_name, CAST(session_id AS VARCHAR) AS key_value, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM sessions) WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
UNION ALL
  SELECT 'participants' AS table_name, 'pk_participants' AS constraint_name, CAST(participant_id AS VARCHAR) AS key_value, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM participants) WHERE participant_id IS NOT NULL GROUP BY participant_id HAVING count(*) > 1
UNION ALL
  SELECT 'queue_items' AS table_name, 'pk_queue_items' AS constraint_name, CAST(queue_item_id AS VARCHAR) AS key_value, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM queue_items) WHERE queue_item_id IS NOT NULL GROUP BY queue_item_id HAVING count(*) > 1
UNION ALL
  SELECT 'votes' AS table_name, 'pk_votes' AS constraint_name, CAST(vote_id AS VARCHAR) AS key_value, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM votes) WHERE vote_id IS NOT NULL GROUP BY vote_id HAVING count(*) > 1
UNION ALL
  SELECT 'users', 'uq_users_username', CAST(lower(rtrim(username)) AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM users) WHERE lower(rtrim(username)) IS NOT NULL GROUP BY lower(rtrim(username)) HAVING count(*) > 1
UNION ALL
  SELECT 'logins', 'uq_logins_token_hash', CAST(token_hash AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM logins) WHERE token_hash IS NOT NULL GROUP BY token_hash HAVING count(*) > 1
UNION ALL
  SELECT 'artists', 'uq_artists_external_id', CAST(external_artist_id AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM artists) WHERE external_artist_id IS NOT NULL GROUP BY external_artist_id HAVING count(*) > 1
UNION ALL
  SELECT 'songs', 'uq_songs_track_id', CAST(track_id AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM songs) WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) > 1
UNION ALL
  SELECT 'sessions', 'uq_sessions_code', CAST(session_code AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM sessions) WHERE session_code IS NOT NULL GROUP BY session_code HAVING count(*) > 1
UNION ALL
  SELECT 'participants', 'uq_participants_session_user', CAST(session_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM participants) WHERE session_id IS NOT NULL AND user_id IS NOT NULL GROUP BY session_id, user_id HAVING count(*) > 1
UNION ALL
  SELECT 'queue_items', 'uq_queue_items_session_position', CAST(session_id AS VARCHAR) || '|' || CAST(position AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM queue_items) WHERE session_id IS NOT NULL AND position IS NOT NULL GROUP BY session_id, position HAVING count(*) > 1
UNION ALL
  SELECT 'votes', 'uq_votes_item_user', CAST(queue_item_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM votes) WHERE queue_item_id IS NOT NULL AND user_id IS NOT NULL GROUP BY queue_item_id, user_id HAVING count(*) > 1
