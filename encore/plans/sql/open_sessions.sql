-- Sessions whose status is exactly Pending, Active or Paused.
SELECT session_id, session_code, status FROM sessions WHERE status IN ('Pending', 'Active', 'Paused')
