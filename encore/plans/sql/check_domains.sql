-- Rows failing the seven value checks (a NULL check passes).
SELECT DISTINCT * FROM (
  SELECT 'songs' AS table_name, 'ck_songs_duration' AS constraint_name, CAST(song_id AS VARCHAR) AS row_key
    FROM songs WHERE NOT (duration_seconds > 0)
  UNION ALL SELECT 'sessions', 'ck_sessions_status', CAST(session_id AS VARCHAR) FROM sessions
    WHERE NOT (status IN ('Pending', 'Active', 'Paused', 'Ended', 'Cancelled'))
  UNION ALL SELECT 'sessions', 'ck_sessions_code', CAST(session_id AS VARCHAR) FROM sessions
    WHERE NOT regexp_full_match(session_code, '[A-Z]{5}')
  UNION ALL SELECT 'participants', 'ck_participants_role', CAST(participant_id AS VARCHAR) FROM participants
    WHERE NOT (role IN ('Host', 'Participant', 'Guest'))
  UNION ALL SELECT 'sessions', 'ck_sessions_end', CAST(session_id AS VARCHAR) FROM sessions WHERE NOT (ended_at >= started_at)
  UNION ALL SELECT 'participants', 'ck_participants_end', CAST(participant_id AS VARCHAR) FROM participants
    WHERE NOT (left_at >= joined_at)
  UNION ALL SELECT 'queue_items', 'ck_queue_items_end', CAST(queue_item_id AS VARCHAR) FROM queue_items
    WHERE NOT (ended_at >= started_at))
