-- The pairs of a login and a purchase within half an hour, once both streams have arrived.
SELECT l.event_id AS login_event_id, p.event_id AS purchase_event_id, session_id, l.user_id,
    TRY(p.parameters ->> '$.order_id') AS order_id,
    date_diff('microsecond', l.event_time, p.event_time) / 1e6 AS seconds_to_purchase
FROM login_events l JOIN session_events p USING (session_id)
WHERE status = 'success' AND event_type = 'purchase' AND seconds_to_purchase BETWEEN 0 AND 1800
