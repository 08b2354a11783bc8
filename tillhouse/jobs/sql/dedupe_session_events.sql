-- One row for each set of events that differ only in their id.
SELECT min(event_id) AS event_id, event_time, user_id, session_id, event_type, parameters, count(*) AS copies
FROM session_events
GROUP BY ALL
