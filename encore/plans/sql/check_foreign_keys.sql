-- References that find no row, across the eleven foreign keys.
  SELECT 'logins' AS table_name, 'fk_logins_user_id' AS constraint_name, CAST(login_id AS VARCHAR) AS row_key, min(user_id) AS missing_value
    FROM (SELECT DISTINCT * FROM logins) x WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
    GROUP BY login_id
UNION ALL
  SELECT 'provider_tokens' AS table_name, 'fk_provider_tokens_user_id' AS constraint_name, CAST(user_id AS VARCHAR) AS row_key, min(user_id) AS missing_value
    FROM (SELECT DISTINCT * FROM provider_tokens) x WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
    GROUP BY user_id
UNION ALL
  SELECT 'songs' AS table_name, 'fk_songs_artist_id' AS constraint_name, CAST(song_id AS VARCHAR) AS row_key, min(artist_id) AS missing_value
    FROM (SELECT DISTINCT * FROM songs) x WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)
    GROUP BY song_id
UNION ALL
  SELECT 'sessions' AS table_name, 'fk_sessions_created_by_user_id' AS constraint_name, CAST(session_id AS VARCHAR) AS row_key, min(created_by_user_id) AS missing_value
    FROM (SELECT DISTINCT * FROM sessions) x WHERE created_by_user_id IS NOT NULL AND created_by_user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
    GROUP BY session_id
UNION ALL
  SELECT 'participants' AS table_name, 'fk_participants_session_id' AS constraint_name, CAST(participant_id AS VARCHAR) AS row_key, min(session_id) AS missing_value
    FROM (SELECT DISTINCT * FROM participants) x WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions WHERE session_id IS NOT NULL)
    GROUP BY participant_id
UNION ALL
  SELECT 'participants' AS table_name, 'fk_participants_user_id' AS constraint_name, CAST(participant_id AS VARCHAR) AS row_key, min(user_id) AS missing_value
    FROM (SELECT DISTINCT * FROM participants) x WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
    GROUP BY participant_id
UNION ALL
  SELECT 'queue_items' AS table_name, 'fk_queue_items_session_id' AS constraint_name, CAST(queue_item_id AS VARCHAR) AS row_key, min(session_id) AS missing_value
    FROM (SELECT DISTINCT * FROM queue_items) x WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions WHERE session_id IS NOT NULL)
    GROUP BY queue_item_id
UNION ALL
  SELECT 'queue_items' AS table_name, 'fk_queue_items_song_id' AS constraint_name, CAST(queue_item_id AS VARCHAR) AS row_key, min(song_id) AS missing_value
    FROM (SELECT DISTINCT * FROM queue_items) x WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)
    GROUP BY queue_item_id
UNION ALL
  SELECT 'queue_items' AS table_name, 'fk_queue_items_added_by_user_id' AS constraint_name, CAST(queue_item_id AS VARCHAR) AS row_key, min(added_by_user_id) AS missing_value
    FROM (SELECT DISTINCT * FROM queue_items) x WHERE added_by_user_id IS NOT NULL AND added_by_user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
    GROUP BY queue_item_id
UNION ALL
  SELECT 'votes' AS table_name, 'fk_votes_queue_item_id' AS constraint_name, CAST(vote_id AS VARCHAR) AS row_key, min(queue_item_id) AS missing_value
    FROM (SELECT DISTINCT * FROM votes) x WHERE queue_item_id IS NOT NULL AND queue_item_id NOT IN (SELECT queue_item_id FROM queue_items WHERE queue_item_id IS NOT NULL)
    GROUP BY vote_id
UNION ALL
  SELECT 'votes' AS table_name, 'fk_votes_user_id' AS constraint_name, CAST(vote_id AS VARCHAR) AS row_key, min(user_id) AS missing_value
    FROM (SELECT DISTINCT * FROM votes) x WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
    GROUP BY vote_id
