-- Session starts after a first load for 2025-12-31 and daily loads through 2026-01-05.
SELECT event_id, session_id, user_id, event_time,
    if(event_time >= '2026-01-01', event_time::DATE, DATE '2025-12-31') AS load_day,
    if(event_time >= '2026-01-01', 'incremental', 'initial') AS load_mode
FROM login_events
WHERE status = 'success' AND (event_time IS NULL OR event_time < '2026-01-06')
