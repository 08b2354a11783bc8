-- The logins that have been handed on once all have arrived.
SELECT event_id, session_id, user_id, event_time
FROM login_events
WHERE status = 'success'
